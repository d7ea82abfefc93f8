"""Pack many small integer records into each row, so shuffling a record costs a few bytes instead of a full row."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PACKET_SCHEMA = "bucket bigint, fields bigint, size bigint, narrow binary, wide binary"
_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("bucket", "fields", "size"), pa.int64())
    | dict.fromkeys(("narrow", "wide"), pa.binary())
)

# Sentinel in the 32-bit ``narrow`` values for a value stored with all 64 bits in ``wide``.
_WIDE_MARKER = (1 << 32) - 1


def encode_packets(buckets: np.ndarray, fields: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Encode one packet per bucket, preserving record order.

    The last field is XOR-delta encoded, so it compresses well if consecutive values are similar.
    """
    min_bucket = buckets.min(initial=0)
    bucket_sizes = np.bincount(buckets - min_bucket)
    order = np.argsort(
        (buckets - min_bucket).astype(np.min_scalar_type(len(bucket_sizes))),
        kind="stable",
    )
    packets = []
    for record_indices in filter(len, np.split(order, np.cumsum(bucket_sizes))):
        values = np.stack([field[record_indices] for field in fields])
        values[-1, 1:] ^= values[-1, :-1].copy()
        narrow = np.minimum(values.view(np.uint64), _WIDE_MARKER).astype(np.uint32)
        # Split into byte planes so that bytes of the same significance are compressed together.
        byte_planes = (
            plane.tobytes() for plane in narrow.view(np.uint8).reshape(-1, 4).T
        )
        compressed = b"".join(
            pa.compress(plane, "zstd", asbytes=True) for plane in byte_planes
        )
        packet = (
            buckets[record_indices[0]],
            *values.shape,
            compressed,
            values[narrow == _WIDE_MARKER].tobytes(),
        )
        packets.append(dict(zip(_ARROW_SCHEMA.names, packet, strict=True)))
    return pa.RecordBatch.from_pylist(packets, _ARROW_SCHEMA)


def decode_packets(packets: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield the records of each packet as a matrix with one row per field."""
    for packet in zip(
        *(packets[name] for name in _ARROW_SCHEMA.names[1:]), strict=True
    ):
        num_fields, num_records, compressed, wide = (value.as_py() for value in packet)
        byte_planes = np.frombuffer(
            pa.decompress(compressed, 4 * num_fields * num_records, "zstd"), np.uint8
        ).reshape(4, -1)
        values = (
            np.stack(byte_planes, axis=1)
            .view(np.uint32)
            .reshape(num_fields, num_records)
            .astype(np.int64)
        )
        values[values == _WIDE_MARKER] = np.frombuffer(wide, np.int64)
        values[-1] = np.bitwise_xor.accumulate(values[-1])
        yield values
