"""Token ids of whole texts from a tokenizer file, encoding each distinct piece of text once."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# The Unicode White_Space characters; \s in Python has four control characters more.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SIGN = r"!-/:-@\[-`{-~"
_WORD = rf"[^\W_]+(?=[{_SIGN}{_SPACE}]|\Z)|[^{_SPACE}]+"
MEMO_UNITS = 1_000_000
MEMO_CHARS = 64


class Encoder:
    """Encodes texts as the tokenizer does for the whole text, without special tokens added.

    The tokenizer splits a text before it merges characters: at the start of white space, and
    between a letter or digit and an ASCII sign. So the ids of a text are those of the units
    between such places, one after the other, and each distinct unit is encoded once. The memo of
    units is emptied when full. A text that spells a special token is encoded whole.

    Works for byte-level BPE, where white space belongs to the word after it, and for BPE with word
    ends, which drops white space and reads A-Z as a-z. Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            source = file.read()
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[str, bytes] = {}
        # U+0130 is the one letter that lower-cases to a letter and a mark.
        special = [re.escape(x["content"]) for x in json.loads(source)["added_tokens"]]
        self.special = re.compile("|".join([*special, "(?-i:\u0130)"]), re.I)
        self.word_end = json.loads(source)["model"].get("end_of_word_suffix")
        self.unit = re.compile(_WORD if self.word_end else rf"[{_SPACE}]*(?:{_WORD})|[{_SPACE}]+")
        vocabulary = self.tokenizer.get_vocab()
        # Marks the one token that ends (word ends) or starts (byte level) a unit of letters.
        self.edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.edge[[i for t, i in vocabulary.items() if (t.endswith(self.word_end) if self.word_end else t[0] == "\u0120")]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, units: list[str]) -> dict[str, bytes]:
        """Ids of each unit. Units of letters alone are encoded many to a text."""
        if self.word_end:
            plain = [u for u in units if u.isalpha()]
        else:
            plain = [u for u in units if u[0] == " " and u[1:].isalpha()]
        ids = np.frombuffer(self._whole([(" " if self.word_end else "").join(plain)])[0], dtype="<u4")
        cuts = np.flatnonzero(self.edge[ids])
        if len(cuts) == len(plain):
            cuts = np.append(0, cuts + 1) if self.word_end else np.append(cuts, len(ids))
            data, at = ids.tobytes(), (4 * cuts).tolist()
            known = {u: data[i:j] for u, i, j in zip(plain, at[:-1], at[1:], strict=True)}
        else:  # a letter that lower-cases to more than letters
            known = dict(zip(plain, self._whole(plain), strict=True))
        rest = [u for u in units if u not in known]
        known.update(zip(rest, self._whole(rest), strict=True))
        return known

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        whole = {i: ids for i in range(len(texts)) if self.special.search(texts[i]) for ids in self._whole([texts[i]])}
        if self.word_end:
            texts = [t.encode().lower().decode() for t in texts]
        split = [[] if i in whole else self.unit.findall(t) for i, t in enumerate(texts)]
        units = list(chain.from_iterable(split))
        found = list(map(self.memo.get, units))
        if None in found:
            gaps = [i for i, ids in enumerate(found) if ids is None]
            new = self._learn(list({units[i] for i in gaps}))
            for i in gaps:
                found[i] = new[units[i]]
            if len(self.memo) + len(new) > MEMO_UNITS:
                self.memo.clear()
            self.memo.update((u, ids) for u, ids in new.items() if len(u) <= MEMO_CHARS)
        out, at = [], 0
        for i, own in enumerate(split):
            out.append(whole[i] if i in whole else b"".join(found[at : at + len(own)]))
            at += len(own)
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
