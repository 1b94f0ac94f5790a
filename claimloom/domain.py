"""Column names, limits and sentinel values shared by claims and grouper records."""

# Composite key that identifies a claim. Key comparisons are null-safe.
CLAIM_KEY = ("member_id", "claimid")
LINE_KEY = "sequencenumber"

# Request field used to round-trip a claim's line keys through the grouper.
KEY_LIST_COLUMN = "medicalrecordnumber"

# Maps each line-level code column to its list column in the grouper response.
CODE_LIST_COLUMNS = {
    "finalgroup": "itemfinalgroup",
    "finalgrouptype": "itemfinalgrouptype",
    "finalgroupcategory": "itemfinalgroupcategory",
}
CODE_COLUMNS = tuple(CODE_LIST_COLUMNS)

# Limits imposed by the grouper and its request layout.
MAX_RESPONSE_LINES = 450
MAX_DIAGNOSES = 24

# Constants with a fixed meaning in the grouper formats and in reports.
ITEM_SEPARATOR = ";"
NO_PROCEDURE = "XX"
NOT_PROCESSED = "0"
NOT_PROCESSED_TEXT = "Claim could not be processed"
UNASSIGNED_GROUP = "999"
PLACEHOLDER_MEMBER = "UNMATCHED"
DAYS_PER_YEAR = 365.25
