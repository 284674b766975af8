"""Shared texts and pure-Python reference implementations for the corpus tests. All texts are synthetic."""

import random
import re
from itertools import combinations

from tests.support import get_sample_data_dir, query

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "It's  what they'd've said ,  isn't it ?\r\n\r\n  Yes...   ",
    "Ünïcödé ΟΔΟΣ İstanbul é ǅ ß × ÷. 日本語のテキスト。😀👍🏽   nbsp  　wide line\x1c\x85 end",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> x  <|startoftext|>'s",
    "12,345.67 3rd x2 \x00\x01 a՘b \U00010d4a1",
    "é" * 700 + " " + "ab" * 3000 + "!" * 999,
]


def load_sample_texts(scale: str = "sf0.001") -> list[str]:
    """Return the texts of the sample documents, ordered by ``doc_id``."""
    return query(
        get_sample_data_dir(scale), "SELECT text FROM documents ORDER BY doc_id"
    )["text"].tolist()


def words(count: int, seed: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def random_sentence(num_words: int, seed: int) -> str:
    """Generate a sentence of random words."""
    return " ".join(words(num_words, seed)) + "."


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None) -> set[tuple]:
    """Return the set of five-word shingles. A text of one to four words yields a single shingle."""
    tokens = split_words(ascii_lower(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets."""
    intersection_size = len(left & right)
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def brute_force_components(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document to the minimum ID in its connected component, linking pairs with Jaccard similarity >= 0.75."""
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (
            components[left] != components[right]
            and jaccard(shingles[left], shingles[right]) >= 0.75
        ):
            min_id, max_id = sorted((components[left], components[right]))
            components = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in components.items()
            }
    return components
