"""Decoding of one serialized block, legacy or SegWit, into plain Python records.

This runs inside a mapInArrow task, one block at a time; Spark spreads the blocks over the
cluster. Variable-length fields make the pass over one block sequential, so the
parallelism is across blocks. Integers are little-endian and unsigned; hashes are shown
byte-reversed as lower-case hex.
"""

from __future__ import annotations

import hashlib
import struct

HEADER_SIZE = 80
MAX_SATOSHI_FIELD = 2 ** 63  # values at or above this do not fit a signed long


class MalformedBlock(ValueError):
    """The bytes do not form a complete block."""


def double_sha256(data: bytes) -> bytes:
    """SHA-256 applied twice."""
    return hashlib.sha256(hashlib.sha256(data).digest()).digest()


def display_hash(digest: bytes) -> str:
    """Byte-reversed lower-case hex, the usual spelling of block and transaction ids."""
    return digest[::-1].hex()


class _Reader:
    __slots__ = ("buf", "pos", "end")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0
        self.end = len(buf)

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > self.end:
            raise MalformedBlock(f"block ends early: need {n} bytes at offset {self.pos}")
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def u8(self) -> int:
        if self.pos >= self.end:
            raise MalformedBlock(f"block ends early at offset {self.pos}")
        v = self.buf[self.pos]
        self.pos += 1
        return v

    def u32(self) -> int:
        return struct.unpack("<I", self.take(4))[0]

    def u64(self) -> int:
        return struct.unpack("<Q", self.take(8))[0]

    def count(self) -> int:
        """A variable-length count: one byte below 0xfd, else 2, 4 or 8 bytes follow."""
        first = self.u8()
        if first < 0xFD:
            n = first
        elif first == 0xFD:
            n = struct.unpack("<H", self.take(2))[0]
        elif first == 0xFE:
            n = self.u32()
        else:
            n = self.u64()
        if n > self.end - self.pos:
            raise MalformedBlock(f"count {n} exceeds the {self.end - self.pos} bytes left")
        return n


def _transaction(r: _Reader) -> dict:
    start = r.pos
    version = r.u32()
    segwit = r.pos < r.end and r.buf[r.pos] == 0
    if segwit:
        r.take(2)  # marker and flag; the flag's value is not checked
    body_start = r.pos
    inputs = []
    for _ in range(r.count()):
        prev = r.take(32)
        index = r.u32()
        script = r.take(r.count())
        sequence = r.u32()
        inputs.append({"prev_tx_hash": display_hash(prev), "prev_output_index": index,
                       "script": script, "sequence": sequence, "witness": []})
    outputs = []
    for _ in range(r.count()):
        value = r.u64()
        # No valid output holds that much; the block stays, with this value unknown.
        outputs.append({"value": value if value < MAX_SATOSHI_FIELD else None, "script": r.take(r.count())})
    body_end = r.pos
    if segwit:
        for item in inputs:
            item["witness"] = [r.take(r.count()) for _ in range(r.count())]
    lock_start = r.pos
    lock_time = r.u32()
    if segwit:
        # The id hashes version, inputs, outputs and lock time: no marker, flag or witness.
        stripped = (r.buf[start:start + 4] + r.buf[body_start:body_end]
                    + r.buf[lock_start:lock_start + 4])
    else:
        stripped = r.buf[start:r.pos]
    return {"tx_hash": display_hash(double_sha256(stripped)), "version": version,
            "segwit": segwit, "lock_time": lock_time, "inputs": inputs, "outputs": outputs}


def decode_block(raw: bytes) -> dict:
    """Header fields, the block hash and the transaction list of one block.

    Bytes after the last transaction are ignored. Raises MalformedBlock when the bytes end
    before the last transaction does.
    """
    if len(raw) < HEADER_SIZE:
        raise MalformedBlock(f"block ends early: {len(raw)} bytes, header needs {HEADER_SIZE}")
    header = raw[:HEADER_SIZE]
    version, = struct.unpack_from("<I", header, 0)
    time_, bits, nonce = struct.unpack_from("<III", header, 68)
    r = _Reader(raw)
    r.pos = HEADER_SIZE
    txs = [_transaction(r) for _ in range(r.count())]
    return {
        "block_hash": display_hash(double_sha256(header)),
        "version": version,
        "prev_hash": display_hash(header[4:36]),
        "merkle_root": display_hash(header[36:68]),
        "time": time_,
        "bits": bits,
        "nonce": nonce,
        "tx_count": len(txs),
        "txs": txs,
    }
