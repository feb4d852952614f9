"""End-to-end jobs over a directory of raw Parquet tables. Output defaults to a scratch directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rosterlake.insights import scorecard
from rosterlake.operators.execution import create_scratch_dir
from rosterlake.periods import get_session_calendar
from rosterlake.quality.constraints import STANDARD_RULES, IntegrityRule
from rosterlake.sources.raw import RawTables
from rosterlake.sources.schemas import SOURCE_TABLES
from rosterlake.sources.store import TableStore
