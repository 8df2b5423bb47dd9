"""Addresses from locking scripts.

Script classification, payload extraction, hashing and the 'script:<sha256>' fallback are
built-in column expressions. Only the text encodings, Base58Check (big-integer division)
and Bech32/Bech32m (BIP 173 / BIP 350 checksums), run in Python, as Arrow-batched pandas
UDFs over the payload column.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Base58 alphabet: digits and letters without 0, O, I and l.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# Bech32 data alphabet (BIP 173).
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients of the Bech32 checksum polynomial (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
# Final constants: 1 for Bech32 (witness version 0), 0x2bc830a3 for Bech32m (BIP 350).
BECH32_CONST = 1
BECH32M_CONST = 0x2BC830A3
MAINNET_HRP = "bc"


def base58check(version: int, payload: bytes) -> str:
    """Base58 of version byte + payload + first 4 bytes of the double SHA-256 of both."""
    data = bytes([version]) + payload
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    n = int.from_bytes(data, "big")
    text = []
    while n:
        n, rem = divmod(n, 58)
        text.append(BASE58_ALPHABET[rem])
    zeros = len(data) - len(data.lstrip(b"\x00"))
    return "1" * zeros + "".join(reversed(text))


def _polymod(values) -> int:
    chk = 1
    for v in values:
        top = chk >> 25
        chk = (chk & 0x1FFFFFF) << 5 ^ v
        for i, g in enumerate(BECH32_GENERATOR):
            if (top >> i) & 1:
                chk ^= g
    return chk


def _hrp_expand(hrp: str):
    return [ord(c) >> 5 for c in hrp] + [0] + [ord(c) & 31 for c in hrp]


def _to_5bit(data: bytes):
    acc, bits, out = 0, 0, []
    for b in data:
        acc = (acc << 8) | b
        bits += 8
        while bits >= 5:
            bits -= 5
            out.append((acc >> bits) & 31)
    if bits:
        out.append((acc << (5 - bits)) & 31)
    return out


def segwit_address(witver: int, program: bytes, hrp: str = MAINNET_HRP) -> str:
    """Bech32 (version 0) or Bech32m (version 1 and up) text of a witness program."""
    const = BECH32_CONST if witver == 0 else BECH32M_CONST
    data = [witver] + _to_5bit(program)
    poly = _polymod(_hrp_expand(hrp) + data + [0] * 6) ^ const
    checksum = [(poly >> 5 * (5 - i)) & 31 for i in range(6)]
    return hrp + "1" + "".join(BECH32_ALPHABET[d] for d in data + checksum)


def encode_payload(kind: str, payload: bytes) -> str:
    """Address text of a payload by script kind ('marker' is the old Base58 rule)."""
    if kind in ("p2pkh", "marker"):
        return base58check(0x00, payload)
    if kind == "p2sh":
        return base58check(0x05, payload)
    if kind in ("p2wpkh", "p2wsh"):
        return segwit_address(0, payload)
    if kind == "p2tr":
        return segwit_address(1, payload)
    raise ValueError(f"no text encoding for script kind {kind!r}")


@pandas_udf(StringType())
def encode_payload_udf(kind: pd.Series, payload: pd.Series) -> pd.Series:
    """Arrow-batched encode_payload over (kind, payload) columns."""
    return pd.Series([None if k is None or p is None or k == "other" else encode_payload(k, bytes(p))
                      for k, p in zip(kind, payload)], dtype=object)


def script_type(script: Column) -> Column:
    """p2pkh, p2sh, p2wpkh, p2wsh, p2tr or other, by the exact standard templates."""
    h = F.hex(script)
    return (F.when(h.rlike("^76A914[0-9A-F]{40}88AC$"), F.lit("p2pkh"))
            .when(h.rlike("^A914[0-9A-F]{40}87$"), F.lit("p2sh"))
            .when(h.rlike("^0014[0-9A-F]{40}$"), F.lit("p2wpkh"))
            .when(h.rlike("^0020[0-9A-F]{64}$"), F.lit("p2wsh"))
            .when(h.rlike("^5120[0-9A-F]{64}$"), F.lit("p2tr"))
            .otherwise(F.lit("other")))


def standard_address(script: Column, kind: Column) -> Column:
    """The address of a script whose ``kind`` is script_type(script).

    The payload is cut out JVM-side and one UDF call per row encodes it; other scripts get
    'script:' and the hex SHA-256 of the script without leaving the JVM.
    """
    payload = (F.when(kind == "p2pkh", F.substring(script, 4, 20))
               .when(kind.isin("p2sh", "p2wpkh"), F.substring(script, 3, 20))
               .when(kind.isin("p2wsh", "p2tr"), F.substring(script, 3, 32)))
    return F.when(kind == "other", F.concat(F.lit("script:"), F.sha2(script, 256))).otherwise(
        encode_payload_udf(kind, payload))


def marker_payload(script: Column) -> Column:
    """Up to 20 bytes after the first 0x14 byte on a byte boundary, else the first 20 bytes."""
    h = F.lower(F.hex(script))
    return F.unhex(F.regexp_extract(h, r"^(?:(?:..)*?14)?(.{0,40})", 1))


def marker_address(script: Column) -> Column:
    """Base58Check with version 00 of the marker payload; kept to compare with old exports."""
    return encode_payload_udf(F.lit("marker"), marker_payload(script))


def with_addresses(outputs, script_col: str = "script", mode: str = "standard"):
    """Add script_type and address to a table of outputs with a binary script column."""
    from ledgerlens.session import ship_package

    ship_package(outputs.sparkSession)
    script = F.col(script_col)
    if mode == "marker":
        return outputs.withColumn("script_type", script_type(script)).withColumn(
            "address", marker_address(script))
    if mode != "standard":
        raise ValueError("mode must be 'standard' or 'marker'")
    typed = outputs.withColumn("script_type", script_type(script))
    return typed.withColumn("address", standard_address(script, F.col("script_type")))
