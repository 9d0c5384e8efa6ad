"""Reading the platform tables and writing results that reruns replace."""

from coursepulse.sources.tables import TABLES, Tables, load_tables, read_table
from coursepulse.sources.workspace import result_dir, work_dir

__all__ = ["TABLES", "Tables", "load_tables", "read_table", "result_dir", "work_dir"]
