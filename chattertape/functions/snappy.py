"""Decompress raw Snappy blocks, which Spark's codec cannot read as it expects Hadoop framing."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# At most, a Snappy element expands 3 bytes into 64. A header that declares a higher ratio is
# corrupt and is rejected before any memory is allocated.
_MAX_EXPANSION = 22


def decompress_lines(block: Column | str) -> Column:
    """Decompress a raw Snappy block into lines, or return null if decompression fails.

    Lines are split on line feeds and their bytes are preserved, even if they are not valid UTF-8.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def decompress_block(compressed: bytes) -> list[bytes] | None:
        uncompressed_size = 0
        for i, byte in enumerate(compressed[:5]):
            uncompressed_size |= (byte & 0x7F) << (7 * i)
            if byte < 0x80:
                break
        if not compressed or uncompressed_size > _MAX_EXPANSION * len(compressed):
            return None
        try:
            return pa.decompress(
                compressed, uncompressed_size, codec="snappy", asbytes=True
            ).split(b"\n")
        except (OSError, ValueError):
            return None

    @F.arrow_udf("array<binary>")
    def decompress_udf(blocks: pa.Array) -> pa.Array:
        lines = [decompress_block(compressed.as_py() or b"") for compressed in blocks]
        return pa.array(lines, pa.list_(pa.binary()))

    return decompress_udf(block).cast("array<string>")
