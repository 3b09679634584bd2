"""Sources and sinks: line files, TSV and count files, message topics."""

from tessera.sources.lines import read_lines, write_lines
from tessera.sources.topic import publish, read_topic, read_topic_batch
from tessera.sources.tsv import (RATINGS_SCHEMA, ROLES_SCHEMA, parse_counts, parse_tsv,
                                 read_counts, read_tsv, write_counts, write_tsv,
                                 write_tuples)

__all__ = ["read_lines", "write_lines", "publish", "read_topic", "read_topic_batch",
           "RATINGS_SCHEMA", "ROLES_SCHEMA", "parse_counts", "parse_tsv", "read_counts",
           "read_tsv", "write_counts", "write_tsv", "write_tuples"]
