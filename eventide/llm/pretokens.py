"""Encoding each distinct stretch of text once.

A tokenizer's work on a stretch between two spaces does not depend on its surroundings if no white space stands before
the space it begins with. Natural text is cut there by Arrow, and only distinct stretches are encoded. Byte-level
tokenizers also end a piece between a word and a punctuation mark, which leaves far fewer distinct stretches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, cloudpickle

# The split pattern of byte-level BPE tokenizers, for the regex library.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after white space as Unicode has it; such texts are one stretch each.
_DOUBLE = r"[\t-\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "
# Where byte-level tokenizers end a piece besides: after a word, and after a single line break that a word follows.
_WORD_END = r"([\p{L}\p{N}])([!-/:-@\[-`{-~\n])"
_LINE_START = r"([!-~]\n)([A-Za-z])"
# Stretches that a worker remembers, and the longest such stretch.
REMEMBERED, REMEMBERED_CHARS = 300_000, 40
# Bytes of text encoded at once; a longer text is encoded alone.
BYTES_AT_ONCE = 2_000_000


def stretches_of(texts: pa.Array, words: bool = False) -> pa.ListArray:
    """Each text cut before its spaces, or left whole if one of these follows other white space.

    With ``words``, texts are also cut between words and punctuation marks or line breaks.
    """
    marks = (chr(c) for c in (*range(0xE000, 0xF900), *range(0xF0000, 0x10FFFE)))
    mark = next(m for m in marks if not pc.any(pc.match_substring(texts, m)).as_py())
    cut = pc.if_else(pc.match_substring_regex(texts, _DOUBLE), texts,
                     pc.replace_substring(texts, pattern=" ", replacement=mark + " "))
    for ends in (_WORD_END, _LINE_START) if words else ():
        cut = pc.replace_substring_regex(cut, pattern=ends, replacement=rf"\1{mark}\2")
    return pc.split_pattern(cut, mark)


class Encoder:
    """Encodes texts by ``encode``, a function from a list of stretches to a uint32 array of ids for each.

    :func:`shared` sends it to the workers, each of which keeps what it has encoded from one task to the next.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.known = encode, {}

    def __getstate__(self):
        return {"encode": self.encode, "known": {}}

    def _ids(self, stretches: list[str]) -> list[bytes]:
        found = list(map(self.known.get, stretches))
        new = [i for i, x in enumerate(found) if x is None]
        for i, ids in zip(new, self.encode([stretches[i] for i in new]) if new else []):
            found[i] = ids
            if len(stretches[i]) <= REMEMBERED_CHARS and len(self.known) < REMEMBERED:
                self.known[stretches[i]] = ids
        return found

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (uint32), and where each text's ids end after a leading 0."""
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        lists = stretches_of(texts, words=True)
        distinct = lists.flatten().dictionary_encode()
        found = self._ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The ids of all stretches in order lie end to end in the data of this array.
        taken = pa.array(found, pa.large_binary()).take(distinct.indices)
        _, places, data = taken.buffers()
        ends = np.frombuffer(places, np.int64, len(taken) + 1) // 4
        offsets = lists.offsets.to_numpy()
        return np.frombuffer(data or b"", "<u4", ends[-1]), ends[offsets - offsets[0]]


_latest: list = []  # the encoder that this worker process received last


def shared(context: SparkContext, encoder: Encoder) -> Broadcast:
    """``encoder`` for :func:`received`; workers need no installed package to read it."""
    return context.broadcast({"pickled": cloudpickle.dumps(encoder)})


def received(sent: Broadcast) -> Encoder:
    """The encoder of this worker process, unpickled when first asked for.

    What an earlier job's encoder remembers is dropped then: workers outlive jobs, and would hold it beside the new one's.
    """
    if "encoder" not in sent.value:
        for earlier in _latest:
            earlier.known.clear()
        _latest[:] = [cloudpickle.loads(sent.value["pickled"])]
        sent.value["encoder"] = _latest[0]
    return sent.value["encoder"]
