"""Exact encoding and decoding with a merge-type SentencePiece vocabulary.

A merge-type (BPE) vocabulary defines one segmentation of a text: the one that repeated
merging of the best-scored neighbours ends in.  Instead of merging whole texts, the
encoder walks from left to right:

* an Aho-Corasick automaton gives the longest piece that starts at each position;
* a piece may follow another one only if merging the characters of both again yields
  exactly these two pieces;
* where no piece fits, the position is marked in a bit field, so that no other path
  tries it again, and the last piece is replaced by its next shorter prefix.

Some characters, such as the word separator or a full stop, stand in a piece only at its
start or behind their like.  Texts are cut in front of them, each part is encoded by
itself, and a bounded table keeps the ids of parts seen before.
"""

from __future__ import annotations

import re
import struct

import ahocorasick
import numpy as np
import sentencepiece

SPACE = "▁"
TABLE_SIZE = 400_000
LONGEST_KEPT_PART = 64


class PieceEncoder:
    """Encodes and decodes texts; ids include the begin and end marks."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        self._begin, self._end = library.bos_id(), library.eos_id()
        self._bytes = [0] * 256
        self._score: dict[str, float] = {}
        self._id: dict[str, int] = {}
        self._shown = [b""] * size
        for i, name in enumerate(names):
            if library.is_byte(i):
                value = int(name[3:5], 16)
                self._bytes[value] = i
                self._shown[i] = bytes([value])
            elif library.is_unknown(i):
                self._shown[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                self._score[name] = library.get_score(i)
                self._id[name] = i
                self._shown[i] = name.replace(SPACE, " ").encode()
        self._names = names
        # A piece that merging never ends in can't be part of a segmentation.
        self._automaton = ahocorasick.Automaton()
        reached = {name for name in self._id if self._merge(name) == [name]}
        for name in reached:
            self._automaton.add_word(name, self._id[name])
        self._automaton.make_automaton()
        self._length = [len(name) for name in names]
        self._shorter = {self._id[name]: next((self._id[name[:k]] for k in range(len(name) - 1, 0, -1)
                                               if name[:k] in reached), None) for name in reached}
        self._pairs: dict[int, bool] = {}
        known = "".join(sorted(name for name in reached if len(name) == 1))
        self._known_runs = re.compile(f"[{re.escape(known)}]+|.", re.DOTALL)
        starts = re.escape("".join(sorted(self._start_characters() - {SPACE})))
        self._parts = re.compile(f"{SPACE}*(?:[^{SPACE}{starts}]+|[{starts}]+[^{SPACE}{starts}]*)|{SPACE}+")
        self._table: dict[str, bytes] = {}

    def _start_characters(self) -> set[str]:
        """ASCII characters, and the separator, that no piece has behind a character of another kind."""
        before: dict[str, set[str]] = {chr(i): set() for i in range(128)} | {SPACE: set()}
        for name in self._id:
            for left, right in zip(name, name[1:]):
                if right in before:
                    before[right].add(left)
        found = set(before)
        while outside := {c for c in found if before[c] - found}:
            found -= outside
        return found

    def _merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost of equals, until none is a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self._score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _remerges_to_both(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces again leaves the border between them."""
        parts, border = [*self._names[left], *self._names[right]], len(self._names[left])
        scores = [self._score.get(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best, at = None, -1
            for k, score in enumerate(scores):
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return True
            if at == border - 1:
                return False
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self._score.get(parts[at - 1] + parts[at])
            if at < len(scores):
                scores[at] = self._score.get(parts[at] + parts[at + 1])

    def _follows(self, left: int, right: int) -> bool:
        """``_remerges_to_both`` with a bounded table of earlier answers."""
        pair = left * len(self._names) + right
        answer = self._pairs.get(pair)
        if answer is None:
            if len(self._pairs) >= TABLE_SIZE:
                self._pairs.clear()
            answer = self._pairs[pair] = self._remerges_to_both(left, right)
        return answer

    def _segment(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        length, follows, longest = self._length, self._follows, self._automaton.iter_long
        ids: list[int] = []
        at, last = 0, -1
        for end, piece in longest(text):  # the longest matches alone, for as long as they fit
            if last >= 0 and not follows(last, piece):
                break
            ids.append(piece)
            last, at = piece, end + 1
        else:
            return ids
        failed = bytearray(len(text) // 8 + 1)
        while True:
            end = at + length[piece]
            if not failed[end >> 3] >> (end & 7) & 1 and (not ids or follows(ids[-1], piece)):
                ids.append(piece)
                if end == len(text):
                    return ids
                at, piece = end, next(longest(text, end))[1]
                continue
            while (shorter := self._shorter[piece]) is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = ids.pop()
                at -= length[piece]
            piece = shorter

    def _encode_part(self, part: str) -> bytes:
        ids: list[int] = []
        for run in self._known_runs.findall(part):
            if run[0] in self._id:
                ids += self._segment(run)
            else:
                ids += [self._bytes[b] for b in run.encode()]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null counts as empty."""
        parts = [np.uint32(self._begin).tobytes()]
        if text:
            table = self._table
            for part in self._parts.findall(SPACE + text.replace(" ", SPACE)):
                ids = table.get(part)
                if ids is None:
                    ids = self._encode_part(part)
                    if len(part) <= LONGEST_KEPT_PART:
                        if len(table) >= TABLE_SIZE:
                            table.clear()
                        table[part] = ids
                parts.append(ids)
        parts.append(np.uint32(self._end).tobytes())
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the separator that encoding puts before it."""
        shown = self._shown
        text = b"".join([shown[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])
        return text.removeprefix(b" ").decode("utf-8", errors="replace")
