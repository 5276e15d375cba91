"""Token ids of whole texts for the vocabulary files of public tokenizers."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Outside Latin script and general punctuation, the two libraries may follow different Unicode versions.
OTHER_SCRIPTS = re.compile("[^\x00-ɏ -⁯]")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes follow in order from U+0100.
    """
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(rest)}


def _ranks(spec: dict) -> dict[bytes, int] | None:
    """Ranks of a plain byte-level BPE vocabulary whose ids follow its merges; None for any other tokenizer."""
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = not spec["normalizer"] and not spec["truncation"] and not spec["padding"] and not model["ignore_merges"]
    if model["type"] != "BPE" or not plain or any(split.get(k) != v for k, v in BYTE_LEVEL.items()):
        return None
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(pairs)):
        return None
    of, added = _byte_of(), {t["content"] for t in spec["added_tokens"]}
    return {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, with no tokens added around it.

    ``path`` names a ``.json`` file of the tokenizers library or a ``.model`` file of sentencepiece; strings of
    special tokens inside a text are treated as that library does by default.  Plain byte-level BPE runs on
    tiktoken, which gives the same ids several times faster; texts in other scripts go to the library itself.
    """
    if path.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.asarray(pieces.encode(text, num_threads=1), np.uint32)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    def exact(text: str) -> np.ndarray:
        return np.asarray(library.encode(text, add_special_tokens=False).ids, np.uint32)

    if (ranks := _ranks(spec)) is None:
        return exact
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    fast = tiktoken.Encoding("plain", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: exact(text) if OTHER_SCRIPTS.search(text) else fast.encode_to_numpy(text, allowed_special="all")


def token_bytes(path: str) -> list[bytes]:
    """The bytes of a text that each token id of a byte-level ``.json`` or of a ``.model`` file stands for."""
    if path.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
        return [
            bytes([int(name[1:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"not a byte-level vocabulary: {path}")
    of = _byte_of()
    found = {i: bytes(of[c] for c in token) for token, i in spec["model"]["vocab"].items() if set(token) <= of.keys()}
    found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


@functools.lru_cache(maxsize=4)
def spaced_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Like ``encoder``, but for a space and the text, with strings of special tokens taken as plain text.

    The library of ``.model`` files puts that space there itself.
    """
    if path.endswith(".model"):
        return encoder(path)
    with open(path, encoding="utf-8") as file:
        ranks = _ranks(json.load(file))
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    library.encode_special_tokens = True

    def exact(text: str) -> np.ndarray:
        return np.asarray(library.encode(f" {text}", add_special_tokens=False).ids, np.uint32)

    if ranks is None:
        return exact
    fast = tiktoken.Encoding("literal", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: exact(text) if OTHER_SCRIPTS.search(text) else fast.encode_to_numpy(f" {text}", disallowed_special=())
