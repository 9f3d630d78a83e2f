"""Token ids of whole texts, through a public tokenizer's vocabulary file.

The tokenizer drops white space and never joins pieces across it, so a text's
ids are its words' ids in a row.  Words repeat, texts don't: each worker keeps
the ids of the words it has met, and the tokenizer runs once per new word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

from windrow.llm.common import per_process

VOCABULARY = "word_bpe_49k.json"
#: Letters with ASCII punctuation behind them, the most common kind of word. No apostrophe, which can start a suffix.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words whose ids a worker keeps at once; beyond that it starts afresh.
KEPT_WORDS = 400_000


class WordIds(dict):
    """Maps a word (UTF-8 bytes) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = PLAIN_WORD.fullmatch(text)
        if plain:
            ids = self.letters(plain[1].lower()) + (self.other(plain[2]) if plain[2] else b"")
        else:
            ids = self.other(text)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def letters(self, piece: str) -> bytes:
        """Ids of a run of lower-case letters, straight from the merge model."""
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece if piece.isascii() else self.as_bytes.pre_tokenize_str(piece)[0][0]
            ids = pack([token.id for token in self.model.tokenize(spelled)])
            self.keep(piece, ids)
        return ids

    def other(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)
            self.keep(piece, ids)
        return ids

    def keep(self, piece: str, ids: bytes) -> None:
        if len(self.pieces) >= KEPT_WORDS:
            self.pieces.clear()
        self.pieces[piece] = ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


def pack(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


def shared_vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The vocabulary file's text for all tasks.

    ``folder`` defaults to the one the environment variable TOKENIZER_DIR names
    on the driver.  The file is a few MB, whatever the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(vocabulary: Broadcast) -> Callable[[bytes | None], bytes]:
    """The worker's encoder; call it inside a task."""
    return per_process(f"word ids {hash(vocabulary.value)}", lambda: WordIds(vocabulary.value)).encode
