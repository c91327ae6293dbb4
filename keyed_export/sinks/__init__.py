"""Where exported lines go: plain text folders and one file per key."""

from keyed_export.sinks.keyed_files import write_file_per_key, write_lines_per_key
from keyed_export.sinks.text import write_text_lines

__all__ = ["write_file_per_key", "write_lines_per_key", "write_text_lines"]
