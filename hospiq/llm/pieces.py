"""Encode texts into SentencePiece ids, and decode them, in time linear in the text.

A byte-pair encoder merges neighbouring symbols, best score first.  Instead of
merging the whole text, this module uses two facts.  Every prefix of a text has
one encoding, so a table of the last token of each prefix holds them all.  And a
row of tokens is an encoding exactly if each two neighbours are the encoding of
their joint text.  The table is therefore filled from the vocabulary's matches in
the text, found by an automaton: the last token of a prefix is the one match ending
there that is compatible with the last token of the prefix before it.  The ids are
read from the table backwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hospiq.llm.common import Remembered

# A text is cut before spaces, around line breaks and between Latin letters and all else.  No merge crosses a cut
# if no piece of the vocabulary holds one; if any does, texts stay whole.
PARTS = r"\n|▁*(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[^▁\nA-Za-zÀ-ÖØ-öø-ɏ]+)|▁+"
CROSSING = r"\n.|.\n|[^▁]▁|[A-Za-zÀ-ÖØ-öø-ɏ][^A-Za-zÀ-ÖØ-öø-ɏ]|[^▁A-Za-zÀ-ÖØ-öø-ɏ][A-Za-zÀ-ÖØ-öø-ɏ]"
ROWS = 500  # texts that a worker returns at a time


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _vocabulary(model: SentencePieceProcessor) -> dict[str, int]:
    special = (model.is_byte, model.is_control, model.is_unknown)
    ids = range(model.get_piece_size())
    if any(map(model.is_unused, ids)) or not any(map(model.is_byte, ids)):
        raise ValueError("only models with byte pieces and without unused pieces are supported")
    return {model.id_to_piece(i): i for i in ids if not any(is_kind(i) for is_kind in special)}


def pair_test(scores: dict[str, float]) -> Callable[[str | None, str], bool]:
    """A function telling whether two tokens stay apart when their joint text is encoded.

    It replays the merges that build both tokens, best score first and leftmost
    on ties, and fails once a merge across their border would come first.  With
    None as the left token it tells whether the right one is ever built.
    """

    @cache
    def history(token: str) -> tuple[list[float], list[str], list[str]] | None:
        """Scores of the merges that build a token; its first and its last symbol before each of them and at the end."""
        symbols, merged, first, last = list(token), [], [token[0]], [token[-1]]
        while len(symbols) > 1:
            best = max(((scores[a + b], -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in scores),
                       default=None)
            if best is None:
                return None
            k = -best[1]
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            merged.append(best[0])
            first.append(symbols[0])
            last.append(symbols[-1])
        return merged + [-np.inf], first, last

    @cache
    def compatible(left: str | None, right: str) -> bool:
        b = history(right)
        if left is None or b is None:
            return b is not None
        a = history(left)
        i = j = 0
        while True:
            across = scores.get(a[2][i] + b[1][j])
            next_a, next_b = a[0][i], b[0][j]
            if across is not None and across > next_a and across >= next_b:
                return False
            if next_a == next_b == -np.inf:
                return True
            if next_a >= next_b:
                i += 1
            else:
                j += 1

    return compatible


@cache
def piece_encoder(model_path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, equal to those of the SentencePiece library.

    It is made once per process, so that tasks find the parts of earlier ones.
    """
    model = SentencePieceProcessor(model_file=model_path)
    vocabulary = _vocabulary(model)
    compatible = pair_test({piece: model.get_score(i) for piece, i in vocabulary.items()})
    letters = set("".join(vocabulary))
    automaton = ahocorasick.Automaton()
    for piece in vocabulary.keys() | letters:
        automaton.add_word(piece, (len(piece) - 1, piece))
    automaton.make_automaton()
    in_bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def encode_part(text: str) -> bytes:
        # last[k] is the last token of the text up to and with character k; it stays None if no piece holds that
        # character, and so does the slot after the end, which stands for the empty prefix as last[-1].
        last: list[str | None] = [None] * (len(text) + 1)
        for end, (before, piece) in automaton.iter(text):
            if last[end] is None and compatible(last[end - before - 1], piece):
                last[end] = piece
        ids, end = [], len(text) - 1
        while end >= 0:
            piece = last[end] or text[end]
            if piece in vocabulary:
                ids.append(vocabulary[piece])
            else:
                ids += [in_bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return array("i", ids[::-1]).tobytes()

    whole = any(map(re.compile(CROSSING).search, vocabulary))
    parts = re.compile("(?s:.+)" if whole else PARTS)
    known = Remembered(encode_part, 300_000)
    word = Remembered(lambda w: b"".join(map(known.__getitem__, parts.findall(w))), 300_000)

    def encode(text: str) -> np.ndarray:
        text = model.normalize(text)
        if whole or "▁▁" in text or " " in text:
            found = map(known.__getitem__, parts.findall(text))
        else:  # single spaces only: each of them starts a word, which holds one part or several
            found = map(word.__getitem__, text.replace("▁", " ▁").replace("\n", " \n ").split(" "))
        return np.frombuffer(b"".join(found), "i4")

    return encode


def encode_pieces(text: Column, model_path: str) -> Column:
    """The SentencePiece ids of a text and the text they decode to, as ``ids`` and ``decoded``.

    For byte-pair models with byte fallback.  Begin and end ids are left out.  A
    null or empty text has no ids and decodes to an empty text.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = piece_encoder(model_path)
        decode = SentencePieceProcessor(model_file=model_path).decode
        for texts in batches:
            for start in range(0, len(texts), ROWS):
                ids = [encode(text or "") for text in texts.iloc[start:start + ROWS]]
                yield pd.DataFrame({"ids": ids, "decoded": [decode(own.tolist()) if len(own) else "" for own in ids]})

    return encoded(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text of SentencePiece ids; empty for a null or empty array."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = SentencePieceProcessor(model_file=model_path).decode
        for rows in batches:
            yield pd.Series([decode(own.tolist()) if own is not None and len(own) else "" for own in rows], dtype=object)

    return decoded(ids)
