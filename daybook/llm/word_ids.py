"""Token ids of texts by a table of distinct words.

Some tokenizers drop white space and treat each word alone. A text's ids are
then those of its words in turn, and every distinct word is encoded once for a
worker. Capitals and closing marks would make many more words distinct, so A-Z are
lower-cased first where the tokenizer does so anyway, and marks stand apart. For any
other tokenizer the whole text is encoded, which gives the same ids more slowly.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Sequence
from itertools import product

import regex

LONGEST_KEPT = 40  # bytes; with the number of words it bounds the table
KEPT_WORDS = 600_000
LONGEST_RUN = 8  # longer ones rarely come again in other words
KEPT_RUNS = 100_000
NORMALIZERS = ({"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "})
#: A letter, a mark, a digit, a sign and the start of a contraction: what can stand beside white space.
KINDS = ("a", "́", "1", "!", "'", "'s")

#: Marks that close a word. The pattern begins with them, since they are rarer than letters.
CLOSING = re.compile(rb"([.,;:!?](?<=[a-z0-9].)[.,;:!?]*)(?=\s)")
#: Words of visible ASCII characters and the letters from À to ÿ. A quote could start a contraction, and < a special token.
PLAIN = re.compile(rb"(?:[!-&(-;=-@\[-~]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
#: The runs that such a word, lower-cased, falls into: letters, single digits and signs.
RUNS = re.compile(rb"[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff]+")
MIXED = 'ab12cé.,"x_y-3$ßz'
#: How byte-level models write the bytes that are no visible Latin-1 character.
HIDDEN = dict(zip([*range(33), *range(127, 161), 173], map(chr, range(256, 324)), strict=True))
BYTE_LETTERS = "".join(HIDDEN.get(i, chr(i)) for i in range(256))

_tables: dict[str, WordIds] = {}


def parts(spec: dict | None, inner: str) -> list[dict]:
    """The steps of a normalizer or pre-tokenizer, which may be a sequence."""
    if not spec:
        return []
    return spec[inner] if spec["type"] == "Sequence" else [spec]


def treats_words_alone(tokenizer: str) -> bool:
    """Whether a tokenizer, given as JSON, lower-cases, drops white space and never looks past it or from a letter to a mark."""
    spec = json.loads(tokenizer)
    splits = parts(spec["pre_tokenizer"], "pretokenizers")
    if not splits or splits[0]["type"] != "Split" or splits[0]["behavior"] != "Removed" or not splits[0]["invert"]:
        return False
    pattern = regex.compile(splits[0]["pattern"].get("Regex", r"\s"))
    spaces = [a + s + b for a, b in product(("", *KINDS), repeat=2) for s in (" ", "\n", "\t ", "　")]
    return (
        all(step in NORMALIZERS for step in parts(spec["normalizer"], "normalizers"))
        and not any(regex.search(r"\s", word) for text in spaces for word in pattern.findall(text))
        and {"type": "Lowercase"} in parts(spec["normalizer"], "normalizers")
        and pattern.findall("a.,") == ["a", ".,"]
        and pattern.findall("1?") == ["1", "?"]
        and pattern.findall(MIXED) == [run.decode() for run in RUNS.findall(MIXED.encode())]
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or regex.search(r"[\s.,;:!?]", t["content"]) for t in spec["added_tokens"])
        and all("<" in t["content"] for t in spec["added_tokens"])
        and [(step["type"], step["add_prefix_space"]) for step in splits[1:]] == [("ByteLevel", False)]
    )


class RunIds(dict[bytes, bytes]):
    """Packed ids by run. A run needs none of the tokenizer's steps before the model."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize

    def __missing__(self, run: bytes) -> bytes:
        ids = array("I", [t.id for t in self.tokenize(charmap_decode(run, "strict", BYTE_LETTERS)[0])]).tobytes()
        if len(run) <= LONGEST_RUN:
            if len(self) > KEPT_RUNS:
                self.clear()
            self[run] = ids
        return ids


class WordIds(dict[bytes, bytes]):
    """Packed ids (little-endian, 32 bits) by word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.runs = RunIds(self.tokenizer.model)
        self.by_word = treats_words_alone(self.tokenizer.to_str())
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, texts: Sequence[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encoded_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids by word. A plain word's are those of its runs, and most runs are known from other words."""
        run_ids = self.runs.__getitem__
        plain = {}
        for word in words:
            if word.isalpha() and word.islower():
                plain[word] = run_ids(word)
            elif PLAIN.fullmatch(word):
                runs = RUNS.findall(word if word.isascii() else word.decode().lower().encode())
                plain[word] = b"".join(map(run_ids, runs))
        others = [w for w in words if w not in plain]
        return plain | dict(zip(others, self.encoded(others), strict=True))

    def __call__(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8."""
        if not self.by_word:
            return self.encoded([text])[0]
        plain = text.lower()
        if not any(token in plain for token in self.special):  # lower-casing could write one
            text = CLOSING.sub(rb" \1", plain)
        words = text.split()
        found = list(map(self.get, words))
        new = []
        if None in found:
            new = list({w for w, ids in zip(words, found, strict=True) if ids is None})
            self.update(self.encoded_words(new))
            found = map(self.__getitem__, words)
        ids = b"".join(found)
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self[word]
        if len(self) > KEPT_WORDS:
            self.clear()
        return ids


def word_ids(path: str) -> WordIds:
    """The worker's table for a tokenizers file, kept from task to task."""
    if path not in _tables:
        _tables.clear()
        _tables[path] = WordIds(path)
    return _tables[path]
