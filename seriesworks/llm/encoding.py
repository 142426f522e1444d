"""Token ids of whole texts from a tokenizer file, with the encodings of recurring fragments kept.

A tokenizer whose pieces never cross a space gives a text the ids of its space-separated words in
turn, and a word the ids of its leading letters and of the rest. Arrow splits a column of texts and
finds its different words and fragments. A worker keeps the fragments it has encoded (up to a fixed
number) and calls the tokenizer for new ones only. Whether a tokenizer works that way is tried on a
probe text when it is loaded; texts with white space next to a space or with one of the tokenizer's
added tokens (such as an end mark), and all texts of tokenizers that fail the probe, are encoded whole.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Latin letters up to an ASCII character that is no letter: a piece of any tokenizer ends there.
_FRAGMENTS = r"(?s)^(?P<head>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[\x00-\x40\[-`{-\x7f].*)?$"
_PROBE = "The cat's 12 hats, don't\nYOU see?  Été naïve --(x) a1b2c3 \n end. don'tell it'street "
_loaded: dict[str, "Encoder"] = {}
#: Fragments given to the tokenizer in one call.
AT_ONCE = 1024
#: Bytes of text that a worker splits into words at once.
TEXT_BYTES = 1 << 20


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, kept: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept = kept
        self.fragments: dict[str, bytes] = {}
        self.by_word = True
        self.by_word = self.encode([_PROBE]) == [self._whole(_PROBE)]

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_fragments(self, wanted: list[str]) -> list[bytes]:
        """Ids of different fragments; the tokenizer gets those that are not known yet."""
        known = list(map(self.fragments.get, wanted))
        new = [i for i, ids in enumerate(known) if ids is None]
        if len(self.fragments) + len(new) > self.kept:
            self.fragments = {f: ids for f, ids in zip(wanted, known) if ids is not None}
        # The tokenizer's results take far more memory than the ids, so few of them exist at once.
        for at in range(0, len(new), AT_ONCE):
            part = new[at:at + AT_ONCE]
            found = self.tokenizer.encode_batch_fast([wanted[i] for i in part], add_special_tokens=False)
            ids = [encoding.ids for encoding in found]
            data, end = np.fromiter(chain.from_iterable(ids), "<u4").tobytes(), 0
            for i, own in zip(part, ids):
                start, end = end, end + 4 * len(own)
                known[i] = self.fragments[wanted[i]] = data[start:end]
        return known

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text; null texts have none."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        if not self.by_word:
            return [self._whole(text) if text else b"" for text in column.to_pylist()]
        if not len(column):
            return []
        column = column.fill_null("")
        whole = np.zeros(len(column), bool)
        for token in self.added:
            whole |= pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", column), " ")
        bounds = split.offsets.to_numpy()
        first = bounds[:-1]
        coded = split.flatten().dictionary_encode()
        words, word = coded.dictionary, coded.indices.to_numpy()

        # After a space, an empty word or one that starts with white space needs its whole text.
        unclear = pc.or_(pc.equal(words, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(words, 0, 1)))
        unclear = unclear.to_numpy(zero_copy_only=False)[word]
        unclear[first] = False
        whole |= np.logical_or.reduceat(unclear, first)

        # A text's first word is one fragment; any other gives a space with its leading letters, and its rest.
        parts = pc.extract_regex(words, _FRAGMENTS)
        heads = pc.binary_join_element_wise(" ", pc.coalesce(pc.struct_field(parts, "head"), words), "")
        rests = pc.fill_null(pc.struct_field(parts, "rest"), "")
        openings = words.take(pa.array(word[first]))
        fragments = pa.concat_arrays([pa.array([""], words.type), heads, rests, openings]).dictionary_encode()
        code, n = fragments.indices.to_numpy(), len(words)
        used = np.stack([code[1:n + 1][word], code[n + 1:2 * n + 1][word]], axis=1)
        used[first, 0], used[first, 1] = code[2 * n + 1:], code[0]

        known = self._encode_fragments(fragments.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(lengths) - lengths
        sizes = lengths[used]
        ends = np.append(0, np.cumsum(sizes.sum(axis=1)))[bounds] * 4
        used, sizes = used.ravel(), sizes.ravel()
        places = np.repeat(starts[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids = np.frombuffer(b"".join(known), "<u4")[places].tobytes()
        return [self._whole(column[i].as_py()) if whole[i] else ids[ends[i]:ends[i + 1]] for i in range(len(column))]


def encoder(path: str) -> Encoder:
    """The worker's own encoder for a tokenizer file, loaded once."""
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
