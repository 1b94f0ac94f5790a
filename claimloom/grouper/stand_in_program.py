"""A stand-in for the licensed grouper, with the same command-line interface and file formats.

It looks up each procedure in a rule table. This exercises the surrounding pipeline but is not a
clinically valid grouping. The script depends only on the standard library.

In addition to the standard options, it accepts `-rules`, a CSV file mapping each procedure to its
three codes, and `-enforce_layout on`, which fails the run if a claim overflows the record layout.
"""

import csv
import os
import sys
from operator import itemgetter

ENCODING = "cp1252"
MAX_RESPONSE_LINES = 450
LINE_SLOTS = 999
CHARGE_WIDTH = 10
PROCESSED, REFUSED = "0", "5"
NOT_PROCESSED = ("0", "0", "0")
UNASSIGNED = ("999", "8", "99")
GROUPING_INPUT_FIELDS = (
    "medicalrecordnumber",
    "procedurehcpcs",
    "birthdate",
    "principaldiagnosis",
)
RESULT_FIELDS = (
    "grouperversionused",
    "claimprocessedflag",
    "itemfinalgroup",
    "itemfinalgrouptype",
    "itemfinalgroupcategory",
)


def read_field_names(layout_path):
    """Read the field names from a layout file, excluding the `newline` terminator."""
    with open(layout_path, encoding="utf-8") as layout:
        names = [
            line.partition(":")[0].strip().lower()
            for line in layout
            if line.count(":") == 26
        ]
    return [name for name in names if name != "newline"]


def overflows_layout(keys, charges):
    """Return whether a claim exceeds the layout's maximum line count or charge width."""
    return (
        keys.count(";") >= LINE_SLOTS
        or max(map(len, charges.split(";"))) > CHARGE_WIDTH
    )


def group(rules, key_list, procedures, birthdate, diagnosis):
    """Return a claim's processed flag and three code lists, plus a list of (error, key) pairs."""
    keys = key_list.split(";")
    response_keys = keys[:MAX_RESPONSE_LINES] if key_list else []
    if birthdate and diagnosis:
        line_rules = [
            rules.get(code) for code in procedures.split(";")[: len(response_keys)]
        ]
        line_rules += [None] * (len(response_keys) - len(line_rules))
        flag = PROCESSED
        codes = [rule or UNASSIGNED for rule in line_rules]
        errors = [
            ("unknown_procedure", key)
            for key, rule in zip(response_keys, line_rules)
            if not rule
        ]
    else:
        flag = REFUSED
        codes = [NOT_PROCESSED] * len(response_keys)
        required_values = {"no_birthdate": birthdate, "no_diagnosis": diagnosis}
        errors = [
            (error, keys[0]) for error, value in required_values.items() if not value
        ]
    if len(keys) > MAX_RESPONSE_LINES:
        errors.append(("over_cap", keys[0]))
    code_lists = map(";".join, zip(*codes)) if codes else ("", "", "")
    return [flag, *code_lists], errors


def needs_quotes(text):
    """Return whether a value must be quoted in a CSV record."""
    return "," in text or '"' in text or "\n" in text or "\r" in text


def quote_fields(values):
    """Quote and escape CSV field values where needed."""
    if not needs_quotes("".join(values)):
        return values
    return ['"' + v.replace('"', '""') + '"' if needs_quotes(v) else v for v in values]


def main(argv):
    """Write a response for each claim in the input file and return the exit status."""
    options = {name[1:]: value for name, value in zip(argv[::2], argv[1::2])}
    csv.field_size_limit(2**31 - 1)
    request_fields = read_field_names(options["input_template"])
    field_index = {
        name: index for index, name in enumerate([*request_fields, *RESULT_FIELDS])
    }
    get_grouping_inputs = itemgetter(
        *(field_index[name] for name in GROUPING_INPUT_FIELDS)
    )
    response_fields = read_field_names(options["upload_template"])
    response_template = ",".join(
        f"{{{field_index[name]}}}" if name in field_index else ""
        for name in response_fields
    )
    with open(options["rules"], encoding="utf-8", newline="") as rules_file:
        rules = {procedure: codes for procedure, *codes in csv.reader(rules_file)}

    log_entries = []
    with (
        open(options["input"], encoding=ENCODING, newline="") as request_file,
        open(
            options.get("upload", os.devnull), "w", encoding=ENCODING, newline=""
        ) as response_file,
    ):
        records = csv.reader(request_file)
        if options["input_header"] == "on":
            next(records, None)
        for record in records:
            if len(record) != len(request_fields):
                sys.exit(
                    f"a record has {len(record)} fields, not {len(request_fields)}"
                )
            keys, *claim_values = get_grouping_inputs(record)
            if options.get("enforce_layout") == "on":
                if overflows_layout(keys, record[field_index["itemcharges"]]):
                    return 1
            results, errors = group(rules, keys, *claim_values)
            response_file.write(
                response_template.format(
                    *quote_fields([*record, options["grouper"], *results])
                )
                + "\r\n"
            )
            log_entries += [",".join(quote_fields(error)) for error in errors]

    if "error_log" in options:
        with open(options["error_log"], "w", encoding=ENCODING, newline="") as log_file:
            log_file.writelines(f"{entry}\r\n" for entry in log_entries)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
