"""Brute-force reference implementations of the corpus operators, for small inputs."""

import base64
import functools
import itertools
import re
from collections import Counter
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridecast.llm.tokens import tokenizer_file

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD_PATTERN.findall(text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def mark_duplicate_bytes(texts, window):
    """Return a mask for each text marking the bytes covered by a window that occurs more than once in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window]
        for text in encoded_texts
        for i in range(len(text) - window + 1)
    )
    masks = [np.zeros(len(text), bool) for text in encoded_texts]
    for text, mask in zip(encoded_texts, masks):
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = True
    return masks


def remove_duplicate_spans(texts, window):
    """Scan the texts in order and return the words of each that are not covered by a previously seen n-gram."""
    seen, deduplicated = set(), []
    for tokens in map(words, texts):
        removed = set()
        for i in range(len(tokens) - window + 1):
            ngram = tuple(tokens[i : i + window])
            if ngram in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        deduplicated.append([word for i, word in enumerate(tokens) if i not in removed])
    return deduplicated


def shingles(text, length=5):
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def find_jaccard_pairs(sets, threshold_percent=75):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def label_connected_components(labels, edges):
    """Return the minimum label in each node's connected component."""
    min_labels, changed = list(labels), True
    while changed:
        changed = False
        for left, right in edges:
            if min_labels[left] != min_labels[right]:
                min_labels[left] = min_labels[right] = min(
                    min_labels[left], min_labels[right]
                )
                changed = True
    return min_labels


def pack_best_fit_decreasing(lengths, capacity):
    """Assign each item, longest first, to the fullest bin it fits in and return the bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return loads


def pack_hierarchically(partitions, capacity, full, fan_in):
    """Return the sorted sequence lengths after repeatedly repacking all underfull bins across adjacent partitions."""
    finished, groups = [], [
        pack_best_fit_decreasing(lengths, capacity) for lengths in partitions
    ]
    while len(groups) > 1:
        finished += [load for group in groups for load in group if load >= full]
        merged_groups = (
            itertools.chain(*groups[start : start + fan_in])
            for start in range(0, len(groups), fan_in)
        )
        groups = [
            pack_best_fit_decreasing([load for load in loads if load < full], capacity)
            for loads in merged_groups
        ]
    return sorted(finished + groups[0])


def compute_mixture_targets(sizes, weights, budget, max_epochs):
    """Return each source's share of the budget, redistributing the excess until no source exceeds ``max_epochs``."""
    capped = set()
    while True:
        remaining = budget * sum(sizes) - sum(max_epochs * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            (
                max_epochs * size
                if i in capped
                else remaining * weights[i] / uncapped_weight
            )
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                i for i, size in enumerate(sizes) if targets[i] > max_epochs * size
            }
        ):
            return targets
        capped |= over_cap


def segmentations(data, pieces):
    """Return all segmentations of ``data`` into ``pieces``."""
    if not data:
        return [[]]
    prefixes = (
        data[:stop] for stop in range(1, len(data) + 1) if data[:stop] in pieces
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(data[len(prefix) :], pieces)
    ]


def phrase_counts(rows, max_words):
    """Count n-grams of up to ``max_words`` words per language. The empty tuple holds the language's word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(tokens)):
                stops = range(start, min(start + max_words, len(tokens)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(tokens[start:stop]))
                    for stop in stops
                )
    return counts


def collocations(rows, max_words, min_count, nested_percent):
    """Return ``(lang, phrase, a, l, r, n, score)`` rows, sorted by language and descending score."""
    counts = phrase_counts(rows, max_words)
    candidates = {
        key: a for key, a in counts.items() if len(key[1]) >= 2 and a >= min_count
    }
    nested = {
        (lang, phrase[start:stop])
        for (lang, phrase), a in candidates.items()
        for start, stop in itertools.combinations(range(len(phrase) + 1), 2)
        if stop - start < len(phrase)
        and 100 * a >= nested_percent * counts[lang, phrase[start:stop]]
    }
    results = []
    for lang, phrase in candidates.keys() - nested:
        a, n = counts[lang, phrase], counts[lang, ()]
        split_counts = [
            (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * a * n // (pair[0] * pair[1])
        )
        results.append(
            (lang, " ".join(phrase), a, left, right, n, 1000 * a * n // (left * right))
        )
    return sorted(results, key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))


@functools.cache
def _load_alignment_tokenizers():
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    ranks = map(
        bytes.split,
        Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    pieces = [
        b.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(b.get_piece_size())
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.encode()
        )
        for piece in pieces
    ]
    return a, {int(rank): base64.b64decode(entry) for entry, rank in ranks}, b, b_bytes


def align_tokens(text, link):
    """Align two tokenizations of a text byte by byte and return the counts, groups and linked token ID pairs."""
    a, a_bytes, b, b_bytes = _load_alignment_tokenizers()
    encodings = (
        [
            (a.encode(" " + text, add_special_tokens=False).ids, a_bytes),
            (b.encode(text), b_bytes),
        ]
        if text
        else []
    )
    if not text or any(
        b"".join(vocab[n] for n in ids) != f" {text}".encode()
        for ids, vocab in encodings
    ):
        encodings = [([], a_bytes), ([], b_bytes)]
    tokens_by_byte = list(
        zip(
            *(
                [(i, n) for i, n in enumerate(ids) for _ in vocab[n]]
                for ids, vocab in encodings
            )
        )
    )
    boundaries = [
        i
        for i in range(1, len(tokens_by_byte))
        if all(x != y for x, y in zip(tokens_by_byte[i - 1], tokens_by_byte[i]))
    ]
    groups = [
        tokens_by_byte[start:stop]
        for start, stop in itertools.pairwise([0, *boundaries, len(tokens_by_byte)])
        if stop
    ]
    link_slice = {"overlap": slice(None), "start": slice(1), "end": slice(-1, None)}[
        link
    ]
    links = [
        (x[1], y[1]) for group in groups for x, y in dict.fromkeys(group[link_slice])
    ]
    serialized = (
        "|".join(
            ",".join(str(n) for _, n in dict.fromkeys(side)) for side in zip(*group)
        )
        for group in groups
    )
    counts = {
        "n_a": len(encodings[0][0]),
        "n_b": len(encodings[1][0]),
        "n_groups": len(groups),
        "n_links": len(links),
    }
    return {**counts, "groups": ";".join(serialized), "links": links}


def rated_alignments(texts, link):
    rows = [align_tokens(text, link) for text in texts]
    counts = Counter(pair for row in rows for pair in row["links"])
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for row in rows:
        row["n_best"] = sum(
            counts[pair] == max_counts[pair[1]] for pair in row["links"]
        )
        row["count_sum"] = sum(counts[pair] for pair in row["links"])
    return rows
