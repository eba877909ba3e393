"""Queries that run each job on a Parquet dump of the source tables and return its report.

The layers and warehouse are written to ``work_dir``, which defaults to a scratch folder. The run time
is ``DEFAULT_RUN_TIME``.
"""

from pyspark.sql import DataFrame, SparkSession
from loamstar.operators.profile import describe_tables, row_count
from loamstar.schemas import DEFAULT_RUN_TIME
from loamstar.session import run_in_parallel, create_report_dataframe
from loamstar.sources.folders import ParquetFolder, list_application_tables, open_dump
from loamstar.sources.scratch import scratch_folder
