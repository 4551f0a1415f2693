"""Reference implementation of spelling variant detection, without hashing or filtering."""

from collections import defaultdict


def find_spelling_variants(counts: dict[str, int], dominance: int = 5) -> list[tuple]:
    neighbors = defaultdict(set)
    words_by_deletion = defaultdict(set)
    for word in counts:
        for pos in range(len(word)):
            words_by_deletion[word[:pos], word[pos + 1 :]].add(word)
    for (prefix, suffix), words in words_by_deletion.items():
        words |= {prefix + suffix} & counts.keys()
        for word in words:
            neighbors[word] |= words - {word}

    def find_correction(word: str) -> str | None:
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        return best if best and counts[best] >= dominance * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_correction(word)) if find_correction(word) else word

    return [
        (
            word,
            find_correction(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(find_correction(word)),
        )
        for word, n in sorted(counts.items())
    ]
