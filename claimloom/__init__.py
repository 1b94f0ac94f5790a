"""Spark pipelines that assign group codes to claim lines using an external grouper."""

from claimloom.grouper.stand_in import stand_in_grouper
from claimloom.operators.describe import Lookups
from claimloom.operators.requests import prepare_requests
from claimloom.plans.grouping.own_claims import group_lines
from claimloom.plans.grouping.run import group_claims
from claimloom.session import build_session
from claimloom.sources.lookups import load_lookup_files
from claimloom.sources.schema_files import read_schema
from claimloom.sources.storage import scratch_space

__all__ = [
    "Lookups",
    "build_session",
    "group_claims",
    "group_lines",
    "load_lookup_files",
    "prepare_requests",
    "read_schema",
    "scratch_space",
    "stand_in_grouper",
]
