"""Spark jobs that prepare, validate and compare land-use projections."""

from landloom.jobs.extract import (
    UndecodableLabelError,
    extract,
    extract_runs,
    finished_runs,
)
from landloom.jobs.intake import ingest_folder
from landloom.jobs.publish import publish_runs, published_runs
from landloom.jobs.split import extract_then_split, fractions, split
from landloom.operators.extraction import extract_land
from landloom.operators.lookups import Lookups
from landloom.operators.shares import observed_fractions
from landloom.operators.split import split_landclass
from landloom.session import build_session
from landloom.sources.readers import LookupFields, MultilineCsv

__all__ = [
    "LookupFields",
    "Lookups",
    "MultilineCsv",
    "UndecodableLabelError",
    "build_session",
    "extract",
    "extract_land",
    "extract_runs",
    "extract_then_split",
    "finished_runs",
    "fractions",
    "ingest_folder",
    "observed_fractions",
    "publish_runs",
    "published_runs",
    "split",
    "split_landclass",
]
