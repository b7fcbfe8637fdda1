"""Web archives (WARC, ISO 28500): writing pages, reading records and assembling captures."""

from hailgrid.llm.warc.captures import archived_pages, assemble_captures
from hailgrid.llm.warc.reading import read_records
from hailgrid.llm.warc.writing import write_pages

__all__ = ["archived_pages", "assemble_captures", "read_records", "write_pages"]
