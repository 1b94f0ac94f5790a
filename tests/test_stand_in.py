"""Unit tests for the stand-in grouper."""

import tracemalloc

from claimloom.grouper import stand_in_program


def layout(*field_names):
    return "".join(name + ":" * 26 + "\n" for name in field_names)


def test_results_are_streamed_to_disk_with_bounded_memory(tmp_path):
    # Synthetic test claim.
    keys = ";".join(["1" * 100] * 10)
    files = {
        "input": f"{keys},{';'.join(['P1'] * 10)},1970-01-01,D1\n" * 5000,
        "input_template": layout(*stand_in_program.GROUPING_INPUT_FIELDS),
        "upload": "",
        "upload_template": layout("medicalrecordnumber", "itemfinalgroup"),
        "rules": "P1,10,2,02\n",
    }
    arguments = ["-input_header", "off", "-grouper", "1"]
    for option, text in files.items():
        (tmp_path / option).write_text(text)
        arguments += [f"-{option}", str(tmp_path / option)]
    tracemalloc.start()
    try:
        assert stand_in_program.main(arguments) == 0
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    output = (tmp_path / "upload").read_bytes()
    assert output == f"{keys},{';'.join(['10'] * 10)}\r\n".encode() * 5000
    assert peak_bytes < len(output) / 5
