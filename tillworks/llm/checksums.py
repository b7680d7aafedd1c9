"""Validators for the checksums that issuers embed in keys. Each assumes the key already has the expected format."""

import hashlib
import string
import zlib
from functools import reduce

# The alphabet of each encoding, ordered by digit value, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def ends_with_crc32(token: str) -> bool:
    """Return whether the last six characters of ``prefix_body`` are the base62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(key: str) -> bool:
    """Return whether the decoded key's last four bytes match the first four of its payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = bytes(len(key) - len(key.lstrip(BASE58[0]))) + number.to_bytes(
        (number.bit_length() + 7) // 8
    )
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Return whether ``<prefix>1<data>`` has a valid Bech32 checksum, i.e. its polymod remainder is 1."""
    prefix, _, data = key.lower().rpartition("1")
    codes = prefix.encode()
    remainder = 1
    for symbol in [
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(BECH32.index, data),
    ]:
        overflow, remainder = divmod(remainder << 5 | symbol, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
