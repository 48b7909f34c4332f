"""Options for the Parquet writer."""

from collections.abc import Iterable

STANDARD_WRITE_OPTIONS = {"compression": "snappy"}

# For large, long-lived tables that merges rewrite: slower writes than ``fast_write_options``, but smaller files.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
}


def fast_write_options(
    dictionary_columns: Iterable[str] = (), compression: str = "zstd"
) -> dict[str, str]:
    """Return writer options for data that is read about as often as it is written.

    Only ``dictionary_columns`` are dictionary-encoded, since building dictionaries takes about half the
    write time of a wide string table. The fastest Zstandard level offsets the increase in size.
    """
    return {
        "compression": compression,
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{name}": "true" for name in dictionary_columns},
    }
