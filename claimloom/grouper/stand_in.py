"""Build a stand-in `GrouperProgram` for environments without the licensed grouper."""

import csv
import io
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from claimloom.domain import CODE_COLUMNS
from claimloom.grouper.program import GrouperProgram
from claimloom.sources.tables import read_table

# Every run loads all rules into memory. This limit is well above the number of procedure codes.
MAX_RULES = 200_000


def stand_in_grouper(procedure_groups: DataFrame, **kwargs: object) -> GrouperProgram:
    """Build a stand-in grouper from the given rules, passing `kwargs` to `GrouperProgram`.

    The script is passed on the command line, so nothing has to be installed on the executors.
    """
    rules = procedure_groups.select("hcpcs", *CODE_COLUMNS).take(MAX_RULES + 1)
    if len(rules) > MAX_RULES:
        raise ValueError(f"the stand-in grouper takes at most {MAX_RULES} rules")
    rules_csv = io.StringIO()
    csv.writer(rules_csv).writerows(sorted(rules))
    python_exec = procedure_groups.sparkSession.sparkContext.pythonExec
    script = (resources.files(__package__) / "stand_in_program.py").read_text(
        encoding="utf-8"
    )
    return GrouperProgram(
        [python_exec, "-I", "-S", "-c", script],
        files={"rules": rules_csv.getvalue()},
        **kwargs,
    )


def load_stand_in_grouper(
    spark: SparkSession, data_dir: str, **kwargs: object
) -> GrouperProgram:
    """Build a stand-in grouper from the `procedure_groups` table in `data_dir`."""
    return stand_in_grouper(read_table(spark, data_dir, "procedure_groups"), **kwargs)
