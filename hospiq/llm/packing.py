"""Pack token streams into training sequences by power-of-two decomposition.

Every document is tokenised, closed with an end token and cut into pieces whose
lengths are the powers of two of its binary representation (as many pieces of
``max_length`` as fit, then each remaining bit).  Pieces of equal length form a
bucket from which fixed-shape batches are drawn, so that a sequence never
crosses documents and never needs padding.  The work is one pass over the
documents without a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hospiq.llm.common import Remembered

# Texts of these characters only are split here; all others are left to the tokenizer.
_OTHER = re.compile(r"[^\t\n\r -~¡«»¿À-ÖØ-öø-ÿ]")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_SPACE = re.compile(r"[ \t\n\r]+")
# Byte-level tokenizers write each byte as a letter: printable ones as themselves, the others as those from 256 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_LETTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


@cache
def word_encoder(tokenizer_path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    For tokenizers that lower-case, split into words and drop white space:
    tokens then never cross words.  Each distinct word is encoded once, and so is each
    distinct run of characters between white space, which holds one word or several.  A
    text that holds an added token, such as an end mark, is left to the tokenizer.

    The function is made once per process, so that tasks find the words of earlier ones.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenize = tokenizer.model.tokenize
    added = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()]

    def pack(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode_word(text: str) -> bytes:
        letters = text if text.isascii() else text.encode().decode("latin-1").translate(_LETTERS)
        return pack([t.id for t in tokenize(letters)])

    word = Remembered(encode_word)
    run = Remembered(lambda r: b"".join(map(word.__getitem__, _WORDS.findall(r))))
    other = Remembered(lambda c: pack(tokenizer.encode(c, add_special_tokens=False).ids), 100_000)

    def encode(text: str) -> bytes:
        lower = text.lower()
        if any(t in lower for t in added):
            return pack(tokenizer.encode(text, add_special_tokens=False).ids)
        if not _OTHER.search(text):
            return b"".join(map(run.__getitem__, lower.split()))
        return b"".join(other[r] if _OTHER.search(r) else run[r.lower()] for r in _SPACE.split(text))

    return encode


def _pieces(tokens: Column, max_length: int) -> Column:
    """Start and length of a document's pieces: as many of ``max_length`` as fit, then one per binary digit of the rest."""
    whole, rest = F.floor(tokens / max_length), tokens % max_length
    full = F.transform(F.slice(F.sequence(F.lit(0).cast("long"), whole), F.lit(1), whole.cast("int")),
                       lambda i: F.struct((i * max_length).alias("start"), F.lit(max_length).cast("long").alias("length")))
    powers = F.array(*[F.lit(1 << bit).cast("long") for bit in range(max_length.bit_length() - 2, -1, -1)] or [F.lit(0).cast("long")])
    digits = F.filter(powers, lambda power: rest.bitwiseAND(power) > 0)
    # Larger digits come first, so a piece starts after those of the rest that are larger than it.
    last = F.transform(digits, lambda power: F.struct((tokens - rest % (power * 2)).alias("start"), power.alias("length")))
    return F.concat(full, last)


def pack_power_of_two(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                      max_length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all
    of its tokens with the end token, and ``ids`` holds the piece's tokens as
    little-endian unsigned 32-bit integers.  Each piece is a sequence of its
    own (``offset`` 0); ``length`` is its bucket.  ``max_length`` must be a
    power of two.

    A null or empty text is a document of the end token alone.  Repeated rows
    and null ids are packed like any other row; other columns are ignored.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = word_encoder(tokenizer_path)
        for texts in batches:
            for at in range(0, len(texts), 500):
                yield pd.Series([(encode(t) if isinstance(t, str) else b"") + end for t in texts.iloc[at:at + 500]], dtype=object)

    tokens = F.octet_length("tokens").cast("long") / 4
    return (documents.select(F.col(doc_id).alias("doc_id"), encoded(F.col(text)).alias("tokens"))
            .withColumn("doc_tokens", tokens.cast("long"))
            .select("doc_id", "tokens", "doc_tokens", F.explode(_pieces(F.col("doc_tokens"), max_length)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset"),
                    F.substring("tokens", F.col("piece.start").cast("int") * 4 + 1, F.col("piece.length").cast("int") * 4).alias("ids")))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
