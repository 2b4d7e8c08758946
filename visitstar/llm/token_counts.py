"""Count the tokens a byte-level BPE tokenizer gives, mostly without merging.

Most pre-tokens of ordinary text are themselves in the vocabulary.  Before the
texts are read, every vocabulary string is encoded once; those that come out as
one token are proven *whole tokens*.  In the texts a whole token counts as one
without any merge, and only the other pre-tokens are merged by the tokenizer.
Their counts are remembered while memory allows, so a frequent word is merged
once per task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitstar.llm.words import sliced

# The split pattern of byte-level BPE pre-tokenizers.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
TOKEN_LIMIT = 512
REMEMBERED = 400_000


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer = Tokenizer.from_str(definition)
    alphabet = _byte_alphabet()
    strings = []
    for entry in json.loads(definition)["model"]["vocab"]:
        if all(c in alphabet for c in entry):
            try:
                strings.append(bytes(alphabet[c] for c in entry).decode("utf-8"))
            except UnicodeDecodeError:
                continue  # part of a character: never a pre-token of its own
    strings = [s for s in strings if SPLIT.fullmatch(s) and SPLIT.findall(s) == [s]]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1]


class TokenCounter:
    """Token counts of texts for one tokenizer definition."""

    def __init__(self, definition: str, whole: list[str], remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)
        self.limit = len(self.whole) + remembered

    def _merge(self, pieces: set[str]) -> None:
        if len(self.known) + len(pieces) > self.limit:
            self.known = dict(self.whole)
        rest = [p for p in pieces if p not in self.known]
        for start in range(0, len(rest), 20_000):
            part = rest[start:start + 20_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        counts, split = [0] * len(texts), []
        for i, text in enumerate(texts):
            if any(token in text for token in self.added):
                # added tokens are cut out before the text is split
                counts[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif text:
                split.append((i, SPLIT.findall(text)))
        known = self.known
        new = {p for p in set(chain.from_iterable(pieces for _, pieces in split)) if p not in known}
        if new:
            if len(known) + len(new) > self.limit:
                new = set(chain.from_iterable(pieces for _, pieces in split))
            self._merge(new)
        value = self.known.__getitem__
        for i, pieces in split:
            counts[i] = sum(map(value, pieces))
        return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of each document, as the tokenizer itself would give them.

    ``tokenizer_path`` names the JSON definition of a byte-level BPE tokenizer; it
    is read once by the driver and sent to the tasks (its size is that of the
    vocabulary, whatever the data).  Returns the id, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``token_limit`` tokens), one row per
    row of ``docs``.  No begin, end or padding tokens are added; special strings
    inside a text count as the tokenizer handles them by default.

    A NULL or empty text has 0 bytes and 0 tokens; repeated rows get equal rows;
    other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    setup = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        counter = TokenCounter(*setup.value)
        for batch in sliced(batches, "text", max_bytes=2 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = np.array(counter.count(texts), np.int64)
            sizes = np.array([len(t.encode("utf-8")) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(tokens),
                 pa.array(tokens > token_limit)], names=["id", "n_bytes", "n_tokens", "over_limit"])

    return source.mapInArrow(
        count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    ).withColumnRenamed("id", id_col)
