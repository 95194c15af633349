"""Packs tokenised documents into training sequences by minimum bin slack."""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mapsheets.llm.common import kept, map_batches, stored

LENGTH = 4096
END = 1
# Distinct words whose ids one worker remembers.
REMEMBERED = 250_000
# Pieces in one batch when they carry their token ids.
AT_ONCE = 1000

# A word of Latin letters whose lower case is as long, and ASCII punctuation behind it (no apostrophe).
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids of whole texts under a vocabulary that drops white space and ends at words.

    White space parts such texts into strings that are encoded alone, so each is encoded once
    and remembered here as little-endian 32-bit numbers. Plain words go straight to the
    vocabulary's merges; all other strings take the full tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # marks that the tokenizer takes out of a text before it looks for words
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        self.merge = self.tokenizer.model.tokenize
        # how the vocabulary's own pre-tokenizer writes the bytes of each letter
        self.alphabet = {i: "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(i)))
                         for i in range(0xC0, 0x180)}
        self.parts: dict[str, bytes] = {}

    def _merged(self, part: str) -> bytes:
        if part not in self.parts:
            self.parts[part] = _packed([t.id for t in self.merge(part)])
        return self.parts[part]

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN.fullmatch(word):
            low, marks = plain[1].lower(), plain[2]
            ids = self._merged(low if low.isascii() else low.translate(self.alphabet))
            if marks:
                ids += self._merged(marks)
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # split() would take the control characters for white space, and part marks that hold some
        if any(c in text for c in "\x1c\x1d\x1e\x1f") or any(m in text for m in self.marks):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > REMEMBERED:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, ids: bool = False) -> DataFrame:
    """Tokenises documents and cuts those over ``length`` tokens into pieces of that length.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, with ``ids`` the
    token ids themselves, and the piece's place (``task``, ``nth``) among those of the same
    length that one task made.
    """
    def rows(names: list, texts: list) -> Iterator[tuple]:
        words, task = kept(tokenizer, lambda: WordIds(tokenizer)), TaskContext.get().partitionId()
        seen = _seen(task)
        for doc, text in zip(names, texts):
            data = words.encode(text or "") + end.to_bytes(4, "little")
            for i, at in enumerate(range(0, len(data), 4 * length)):
                part = data[at:at + 4 * length]
                n = len(part) // 4
                yield doc, i, at // 4, n, crc32(part), *([np.frombuffer(part, "<u4").astype(words.kind).tobytes()] if ids else []), task, seen[n]
                seen[n] += 1

    return map_batches(docs.select("doc_id", "text"), rows,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
                       f"ids_crc32 long, {'ids binary, ' if ids else ''}task int, nth long", AT_ONCE if ids else 20_000)


_state: dict = {}


def _seen(task: int) -> Counter:
    """Pieces of each length that the current task attempt has made."""
    attempt = (TaskContext.get().stageId(), task, TaskContext.get().taskAttemptId())
    if _state.get("attempt") != attempt:
        _state.update(attempt=attempt, seen=Counter())
    return _state["seen"]


def fill(counts: dict[int, int], length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns that use up all pieces: how many sequences have it, and its (length, copies).

    Each pattern starts with the longest piece left. Sums that the other lengths can reach in
    the room beside it are the set bits of one integer, shifted by each length in turn; the
    highest bit is the fullest sequence. It is repeated while its pieces last, so the work
    follows the number of different lengths and not of pieces.
    """
    counts, patterns = dict(counts), []
    left = sorted((n for n, c in counts.items() if c), reverse=True)
    while left:
        longest = left[0]
        room = length - longest
        whole, reach, steps = (1 << room + 1) - 1, 1, []
        for n in left:
            if n > room:
                continue
            spare, copies = min(counts[n] - (n == longest), room // n), 1
            while spare > 0:  # 1, 2, 4 ... copies and the rest make up every number
                copies = min(copies, spare)
                steps.append((n, copies, reach))
                reach |= reach << n * copies & whole
                spare -= copies
                copies *= 2
            if reach >> room:
                break
        used, total = Counter({longest: 1}), reach.bit_length() - 1
        for n, copies, before in reversed(steps):
            if not before >> total & 1:
                used[n] += copies
                total -= n * copies
        times = min(counts[n] // c for n, c in used.items())
        for n, c in used.items():
            counts[n] -= times * c
        patterns.append((times, sorted(used.items(), reverse=True)))
        left = [n for n in left if counts[n]]
    return patterns


def places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """The patterns as rows (length, first piece, copies, first sequence, offset), sorted."""
    taken, rows, sequence = Counter(), [], 0
    for times, parts in patterns:
        offset = 0
        for n, copies in parts:
            rows.append((n, taken[n], copies, sequence, offset))
            taken[n] += times * copies
            offset += n * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end: int = END, ids: bool = False) -> DataFrame:
    """Places every document in as few sequences of at most ``length`` tokens as it can.

    ``docs`` needs ``doc_id`` (any type, null and repeated ids allowed) and ``text`` (null
    counts as empty); other columns are ignored. ``tokenizer`` is the path of a vocabulary
    file with word ends (default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``). A document is
    its ids and ``end``; only longer ones than ``length`` are cut. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. With ``ids`` there is also
    the column ``ids``, the piece's token ids as little-endian unsigned numbers: of 16 bits if the
    vocabulary has at most 2^16 entries, else of 32. A sequence is the ``ids`` of its pieces in the
    order of ``offset``.

    Only the number of pieces of each length, at most ``length`` figures, comes to the driver.
    The plan made from it says where the n-th piece of each length goes.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    made = stored(pieces(docs, path, length, end, ids))
    content = ["ids"] if ids else []
    by_task = made.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = places(fill(counts, length))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = made.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *content, (F.col("before") + F.col("nth")).alias("nth"))
    steps = {int(n): plan[plan[:, 0] == n] for n in np.unique(plan[:, 0])}

    def rows(*columns: list) -> Iterator[tuple]:
        for doc, piece, start, n, crc, *part, nth in zip(*columns):
            own = steps[n]
            _, first, copies, sequence, offset = own[np.searchsorted(own[:, 1], nth, "right") - 1].tolist()
            turn, slot = divmod(nth - first, copies)
            yield doc, piece, start, n, crc, *part, sequence + turn, offset + slot * n

    return map_batches(numbered, rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                                       f"length long, ids_crc32 long, {'ids binary, ' if ids else ''}sequence_id long, offset long",
                       AT_ONCE if ids else 20_000)
