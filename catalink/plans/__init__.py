"""Jobs that write catalog results as tables, and the end-to-end catalog report."""
from catalink.sources.storage import read_written, run_folder, work_root, write_table

__all__ = [
    "read_written",
    "run_folder",
    "work_root",
    "write_table",
]
