"""Compression bands against a plain version, and parts of long texts."""

from __future__ import annotations

import math
import random
import string

import zstandard

from varzea.llm import quality_rules as rules


def plain_verdicts(texts: list[bytes]) -> list[bool]:
    """Whether each text is kept, with quartiles from sorted lists."""
    size = rules.CHUNK_BYTES

    def ratio(x: bytes) -> float:
        return len(x) / max(1, len(zstandard.ZstdCompressor(level=3).compress(x)))

    def chunks(x: bytes) -> list[float]:
        cut = [x[i : i + size] for i in range(0, len(x), size)]
        return [] if len(cut) < 2 else [ratio(c) for c in [*cut[:-1], x[-size:]]]

    def band(values: list[float]) -> tuple[float, float, float]:
        low, middle, high = (sorted(values)[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.75))
        slack = middle * max(rules.SLACK, 1 / math.sqrt(len(values)))
        return min(low - rules.FENCE * (high - low), middle - slack), max(high + rules.FENCE * (high - low), middle + slack), middle

    def kind(x: bytes) -> int:
        return math.floor(math.log2(max(1, len(x))) * rules.CLASSES)

    parts = {c for x in texts for c in chunks(x)}
    part_low, part_high, middle = band(list(parts)) if parts else (0, 0, 0)
    out = []
    for x in texts:
        words = x.split()
        low, high, _ = band([r for _, r in {(len(y), ratio(y)) for y in texts if y and kind(y) == kind(x)}]) if x else (1, 0, 0)
        own = chunks(x)
        bad = sum(not part_low <= c <= part_high for c in own)
        far = any(not middle + rules.FAR * (part_low - middle) <= c <= middle + rules.FAR * (part_high - middle) for c in own)
        out.append(len(words) >= 20 and rules.repeated_words(words) <= 0.3 * len(words) and low <= ratio(x) <= high
                   and bad <= rules.BAD_CHUNKS * len(own) and not far)
    return out


def test_whole_texts_are_held_to_the_bands(spark):
    rng = random.Random(8)
    known = ["".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randrange(2, 10))) for _ in range(900)]

    def prose(size: int) -> str:
        text = ""
        while len(text) < size:
            text += rng.choice(known) + " "
        return text[:size]

    noise = "".join(rng.choice(string.ascii_letters + string.digits + "  ") for _ in range(4000))
    texts = [prose(rng.randrange(100, 40_000)) for _ in range(60)]
    texts += [prose(40_000) + noise, noise + prose(40_000), prose(5_000) + "a" * 3900, prose(4096), prose(4097), prose(8192), "", "few words"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    measures = rules.with_measures(rows, "m").select("doc_id", "m.*")
    kept = [r.kept for r in sorted(rules.verdicts(measures).collect())]
    assert [bool(k) for k in kept] == plain_verdicts([t.encode() for t in texts])
    assert sum(map(bool, kept[:60])) >= 57 and not any(kept[60:63])
