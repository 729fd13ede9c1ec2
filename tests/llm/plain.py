"""Unoptimised reference implementations of the operators in plain Python."""

import re
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tierhouse.llm.queries import TOKENIZER
from tierhouse.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force_clusters(texts, shingle_size=5, threshold_pct=80):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((components[left], components[right]))
            if low != high:
                components = [
                    low if component == high else component for component in components
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return sorted(
        (match.start(), priority, match.end(), pii_type)
        for priority, (pii_type, (pattern, is_valid)) in enumerate(PII_TYPES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, tokenizer_name=TOKENIZER):
    return _tokenizer(tokenizer_name).encode(text, add_special_tokens=False).ids
