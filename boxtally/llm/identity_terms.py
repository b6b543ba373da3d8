"""Generate counterfactual sentences by substituting identity terms."""

import re
from collections.abc import Iterator, Sequence

# Lowercase English identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_GROUPS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("citizen", "immigrant", "refugee"),
    ("citizens", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield ``(original, counterfactual)`` sentence pairs for each identity term substitution.

    Both sentences are lowercased and reduced to space-separated words. Each pair replaces all
    occurrences of one term with another term from the same group.
    """
    group_by_term = {term: group for group in groups for term in group}
    for sentence in _SENTENCE.findall(text.lower()):
        words = _WORD.findall(sentence)
        for term in sorted(group_by_term.keys() & words):
            for replacement in group_by_term[term]:
                if replacement != term:
                    swapped = (replacement if word == term else word for word in words)
                    yield " ".join(words), " ".join(swapped)
