"""Fernet tokens from built-in functions, so that messages are sealed and opened inside the JVM.

A token is URL-safe base64 of: version (1 byte), time (8), IV (16), AES-128-CBC ciphertext, HMAC-SHA256 (32).
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.columns import ColumnLike, column

_VERSION = b"\x80"
_HEADER_BYTES = 9
_BLOCK_BYTES = 16
_SIGNATURE_BYTES = 32
_SHA256_BLOCK_BYTES = 64
_URL_SAFE_BASE64 = r"\A[\w-]++={0,2}\z"


@dataclass(frozen=True)
class SealingKeys:
    signing: bytes = field(repr=False)
    encryption: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.signing) != _BLOCK_BYTES or len(self.encryption) != _BLOCK_BYTES:
            raise ValueError(
                "the signing key and the encryption key must each be 16 bytes long"
            )

    @classmethod
    def from_fernet_key(cls, key: str) -> "SealingKeys":
        """Split a standard Fernet key: 32 bytes in URL-safe base64, the signing half first."""
        raw = base64.urlsafe_b64decode(key)
        return cls(raw[:_BLOCK_BYTES], raw[_BLOCK_BYTES:])


def hmac_sha256(message: Column, key: bytes) -> Column:
    """HMAC (RFC 2104) of a binary column, for keys of up to 64 bytes."""
    digest = message
    for pad in (0x36, 0x5C):
        padded_key = bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0"))
        digest = F.unhex(F.sha2(F.concat(F.lit(padded_key), digest), 256))
    return digest


def seal(text: Column, keys: SealingKeys, issued_at: int, nonce: Column) -> Column:
    """The token of a text. ``issued_at`` is in epoch seconds, and ``nonce`` must differ between rows.

    The IV is a keyed hash of the time, the nonce and the text. It cannot be predicted without the key, and
    a retried task produces the same token again.
    """
    header = F.lit(_VERSION + issued_at.to_bytes(8, "big"))
    seed = F.concat(header, F.concat_ws(":", nonce.cast("string"), text).cast("binary"))
    iv = F.substring(hmac_sha256(seed, b"iv:" + keys.encryption), 1, _BLOCK_BYTES)
    iv_and_ciphertext = F.aes_encrypt(
        text, F.lit(keys.encryption), F.lit("CBC"), F.lit("PKCS"), iv
    )
    body = F.concat(header, iv_and_ciphertext)
    standard = F.base64(F.concat(body, hmac_sha256(body, keys.signing)))
    return _replace(standard, {"\r\n": "", "+": "-", "/": "_"})


def _replace(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def decode_token(token: ColumnLike) -> Column:
    """The bytes of a token; null unless it is padded URL-safe base64."""
    token = column(token)
    standard = _replace(token, {"-": "+", "_": "/"})
    return F.when(
        token.rlike(_URL_SAFE_BASE64) & (F.octet_length(token) % 4 == 0),
        F.unbase64(standard),
    )


def verify_and_decrypt(raw: Column, keys: SealingKeys) -> Column:
    """The plain bytes inside :func:`token_bytes`; null if form, signature or padding is wrong.

    Nothing is decrypted before its signature has been checked.
    """
    body_length = F.length(raw) - _SIGNATURE_BYTES
    sealed_length = body_length - _HEADER_BYTES
    is_well_formed = (
        (F.substring(raw, 1, 1) == F.lit(_VERSION))
        & (sealed_length >= 2 * _BLOCK_BYTES)
        & (sealed_length % _BLOCK_BYTES == 0)
    )
    signature = F.substring(raw, -_SIGNATURE_BYTES, _SIGNATURE_BYTES)
    is_authentic = (
        hmac_sha256(F.substring(raw, 1, body_length), keys.signing) == signature
    )
    iv_and_ciphertext = F.substring(raw, _HEADER_BYTES + 1, sealed_length)
    plain = F.try_aes_decrypt(
        iv_and_ciphertext, F.lit(keys.encryption), F.lit("CBC"), F.lit("PKCS")
    )
    return F.when(is_well_formed & is_authentic, plain)
