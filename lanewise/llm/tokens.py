"""Token ids from a byte-level BPE tokenizer, which is asked only about words not seen lately."""

import os
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from lanewise.errors import InvalidInputError
from lanewise.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
)
from lanewise.llm.words import hash_spans

# Bytes that begin a character other than white space. The four left out may begin Unicode spaces.
_IS_WORD_START_BYTE = np.array(
    [code > 0x20 and code not in b"\xc2\xe1\xe2\xe3" for code in range(256)]
)
_CACHE_SLOTS, _IDS_PER_SLOT = 1 << 21, 12
_WORDS_PER_REQUEST = 64
_SENTENCE_END_PATTERN = re.compile(r"[.!?…][\"'”’)\]]*\Z")
_HARD_BREAK_PATTERN = re.compile(r"[\n。！？]\Z")


def load_vocabulary(path: str | None = None) -> dict:
    """A tokenizer with tables by token id, as plain values that can be broadcast.

    `path` is a `tokenizers` file, by default `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    splitter = tokenizer.pre_tokenizer
    by_words = isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
    if not by_words or splitter.add_prefix_space or tokenizer.normalizer:
        raise InvalidInputError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # A token is spelled with one character for each of its bytes.
    tokens = [
        tokenizer.id_to_token(number) for number in range(tokenizer.get_vocab_size())
    ]
    decoder = tokenizer.decoder
    texts = [decoder.decode([token]) for token in tokens]
    return {
        "tokenizer": tokenizer,
        "bytes": np.array([len(token) for token in tokens]),
        "may_end_sentence": np.array(
            [bool(_SENTENCE_END_PATTERN.search(text)) for text in texts]
        ),
        "ends_sentence": np.array(
            [bool(_HARD_BREAK_PATTERN.search(text)) for text in texts]
        ),
        "spaced": np.array([text[:1].isspace() for text in texts]),
    }


def find_sentence_boundaries(vocabulary: dict, ids: np.ndarray) -> np.ndarray:
    """The positions between two ids at which a sentence or a line ends."""
    surely = vocabulary["ends_sentence"]
    spaced = vocabulary["spaced"]
    last = np.flatnonzero(
        (vocabulary["may_end_sentence"] | surely).take(ids[:-1], mode="clip")
    )
    return (
        last[
            surely.take(ids[last], mode="clip")
            | spaced.take(ids[last + 1], mode="clip")
        ]
        + 1
    )


def encode(vocabulary: dict, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids that the tokenizer gives each whole text, end to end, and the texts' bounds.

    Such a tokenizer never merges across the space in front of a word, so a text can be encoded
    word by word. Recent words are kept in a cache of fixed size inside `vocabulary`.
    """
    data, text_starts = from_binary_array(texts, np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[_IS_WORD_START_BYTE[data[spaces + 1]]]] = True
    is_cut[text_starts] = True
    cuts = np.flatnonzero(is_cut)
    numbers, hashes = pd.factorize(hash_spans(data, cuts[:-1], np.diff(cuts)))
    examples = np.empty(len(hashes), np.int64)
    examples[numbers] = np.arange(len(numbers))

    cache = _get_token_cache(vocabulary)
    slots = (hashes % np.uint64(len(cache))).view(np.int64)
    entries = cache.take(slots)
    known = (entries["hash"] == hashes) & (entries["count"] <= _IDS_PER_SLOT)
    missing = examples[~known]
    fresh, fresh_counts = _tokenize_words(
        vocabulary, data, cuts[missing], cuts[missing + 1] - cuts[missing]
    )
    entries["hash"], entries["count"][~known] = hashes, fresh_counts

    counts = entries["count"].astype(np.int64)
    ids = np.empty(counts.sum(), np.uint32)
    from_cache = np.repeat(known, counts)
    in_slot = np.arange(_IDS_PER_SLOT) < counts[:, None]
    ids[from_cache], ids[~from_cache] = entries["ids"][in_slot & known[:, None]], fresh
    entries["ids"][in_slot & ~known[:, None]] = fresh[
        concat_ranges(0, fresh_counts) < _IDS_PER_SLOT
    ]
    cache.put(slots[~known], entries[~known])

    ids, word_bounds = from_binary_array(
        to_binary_array(ids, lengths_to_offsets(counts)).take(numbers), np.uint32
    )
    return ids, word_bounds[np.searchsorted(cuts, text_starts)]


def _get_token_cache(vocabulary: dict) -> np.ndarray:
    if "cache" not in vocabulary:
        id_type = np.min_scalar_type(len(vocabulary["bytes"]))
        entry = [
            ("hash", np.uint64),
            ("count", np.uint32),
            ("ids", id_type, _IDS_PER_SLOT),
        ]
        vocabulary["cache"] = np.zeros(_CACHE_SLOTS, entry)
    return vocabulary["cache"]


def _tokenize_words(
    vocabulary: dict, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The tokenizer's ids for some words, end to end, and how many each word has.

    Words are sent many to a request. One that lacks the leading space has to come first in one.
    """
    bounds = lengths_to_offsets(lengths)
    second = data.take(starts + 1, mode="clip")
    opens_request = (
        (data[starts] != ord(" ")) | (lengths == 1) | ~_IS_WORD_START_BYTE[second]
    )
    opens_request[::_WORDS_PER_REQUEST] = True
    request_bounds = np.append(bounds[:-1][opens_request], bounds[-1])
    requests = to_binary_array(
        data[concat_ranges(starts, lengths)], request_bounds
    ).view(pa.string())
    # A task has one core, and the tokenizer would otherwise start a thread for each of the host's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = vocabulary["tokenizer"]
    answers = tokenizer.encode_batch_fast(
        requests.to_pylist(), add_special_tokens=False
    )
    ids = np.fromiter(chain.from_iterable(answer.ids for answer in answers), np.uint32)
    return ids, np.diff(
        np.searchsorted(lengths_to_offsets(vocabulary["bytes"][ids]), bounds)
    )
