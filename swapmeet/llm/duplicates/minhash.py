"""Executor-side near-duplicate detection: MinHash sketching, candidate pruning and verification."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, count
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SIGNATURE_BATCH_SIZE = 32
SHINGLES_PER_STEP = 256

# The golden ratio in 64 and 32 bits: odd multipliers that mix well.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B9)


class MinHashLSH:
    """MinHash LSH matcher with a similarity threshold and a bound on false negatives.

    Texts match if their sets of `shingle_size`-word shingles have a Jaccard similarity of at least
    `percent`. The false-negative rate at that threshold is at most `miss_probability`, split evenly
    between LSH banding and pruning. It is much lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_size: int = 5,
        percent: int = 75,
        miss_probability: float = 1e-5,
        band_rows: int = 6,
    ):
        if not (0 < percent < 100 and 0 < miss_probability < 1):
            raise ValueError(
                "percent must lie within (0, 100) and miss_probability within (0, 1)"
            )
        self.shingle_words = shingle_size
        self.percent = percent
        self.band_rows = band_rows
        threshold = percent / 100
        self.bands = ceil(log(miss_probability / 2) / log(1 - threshold**band_rows))
        signature_size = self.bands * band_rows
        seeds = [
            xxh3_64_intdigest(str(i).encode()) >> 32 | 1 for i in range(signature_size)
        ]
        self._multipliers = np.array(seeds, np.uint32)

        batch_ends = [
            *range(SIGNATURE_BATCH_SIZE, signature_size, SIGNATURE_BATCH_SIZE),
            signature_size,
        ]
        # A posterior cutoff p prunes a pair at the threshold with probability <= p / (1 - threshold).
        min_posterior = miss_probability / 2 / len(batch_ends) * (1 - threshold)
        self.least_matches = {
            end: least_matches(end, threshold, min_posterior) for end in batch_ends
        }

    def sketch(self, texts: pa.Array) -> Iterator[tuple]:
        """Return columns of shingle set sizes, word sequence digests and MinHash signatures."""
        return zip(*map(self._sketch, texts.cast(pa.binary()).to_pylist()))

    def shingle_hashes(self, texts: pa.Array) -> list[list[np.ndarray]]:
        """Return a single column containing each text's shingle hashes."""
        return [
            [
                self._hashes(_split_words(text)).view(np.int64)
                for text in texts.to_pylist()
            ]
        ]

    def screen(self, tile: list[dict]) -> Iterator[dict]:
        """Yield the tile's documents that are in a candidate pair, with the `partners` to verify.

        Signatures are compared in batches, and a pair is pruned as soon as its posterior
        probability of reaching the threshold falls below the cutoff.
        """
        ids = _field_to_numpy(tile, "doc_id")
        sizes = _field_to_numpy(tile, "n_shingles")
        signatures = np.frombuffer(b"".join(doc["signature"] for doc in tile), np.uint8)
        signatures = signatures.reshape(len(tile), -1)
        a, b = _get_hub_pairs(tile) if "hubs" in tile[0] else _get_probe_pairs(tile)
        size_mask = 100 * np.minimum(sizes[a], sizes[b]) >= self.percent * np.maximum(
            sizes[a], sizes[b]
        )
        a, b = a[size_mask], b[size_mask]

        matches, start = np.zeros(len(a), np.int64), 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches += (batch[a] == batch[b]).sum(axis=1)
            is_candidate = matches >= min_matches
            a, b, matches, start = (
                a[is_candidate],
                b[is_candidate],
                matches[is_candidate],
                end,
            )
            if not len(a):
                return
        # A pair that collides in several bands is processed only in the first one.
        bands = signatures.view(f"V{self.band_rows}")
        for band in range(tile[0]["band"]):
            band_differs = bands[a, band] != bands[b, band]
            a, b, matches = a[band_differs], b[band_differs], matches[band_differs]

        partners = {int(index): [] for index in np.union1d(a, b)}
        similarity_order = np.argsort(-matches, kind="stable")
        for index, partner_id in zip(
            a[similarity_order].tolist(), ids[b[similarity_order]].tolist()
        ):
            partners[index].append(partner_id)
        for index, partner_ids in partners.items():
            yield {**tile[index], "partners": partner_ids}

    def confirm(self, tile: list[dict]) -> Iterator[dict]:
        """Yield edges between a screened tile's components, verified by exact Jaccard similarity.

        Union-find skips pairs that are already connected, so there are fewer edges than documents.
        """
        shingle_to_id = defaultdict(count().__next__)
        shingles_by_doc, component_by_doc = {}, {}
        for doc in sorted(tile, key=lambda doc: doc["text"], reverse=True):
            shingles = set(map(shingle_to_id.__getitem__, self._shingles(doc["text"])))
            shingles_by_doc[doc["doc_id"]] = np.fromiter(
                shingles, np.int64, len(shingles)
            )
            component_by_doc[doc["doc_id"]] = doc["component"]
        parent = {label: label for label in component_by_doc.values()}

        def find_root(label: int) -> int:
            while parent[label] != label:
                parent[label] = label = parent[parent[label]]
            return label

        shingle_mask = np.zeros(len(shingle_to_id), bool)
        for doc in tile:
            doc_shingles = shingles_by_doc[doc["doc_id"]]
            shingle_mask[doc_shingles] = True
            for partner_id in doc["partners"]:
                low, high = sorted(
                    (
                        find_root(doc["component"]),
                        find_root(component_by_doc[partner_id]),
                    )
                )
                if low != high:
                    overlap = np.count_nonzero(
                        shingle_mask[shingles_by_doc[partner_id]]
                    )
                    if 100 * overlap >= self.percent * (
                        len(doc_shingles) + len(shingles_by_doc[partner_id]) - overlap
                    ):
                        parent[high] = low
                        yield {"src": low, "dst": high}
            shingle_mask[doc_shingles] = False

    def _shingles(self, text: bytes) -> Iterator[bytes]:
        words = _split_words(text)
        shifted = [words[i:] for i in range(min(self.shingle_words, len(words)))]
        return map(b" ".join, zip(*shifted))

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes. `words` must not be empty."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingle_size = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            shingles = shingles * _MIX_64 + word_hashes[i : i + len(shingles)]
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def _sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        words = _split_words(text)
        if not words:
            return 0, None, None
        shingles = self._hashes(words)
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_STEP):
            permuted = values[start : start + SHINGLES_PER_STEP] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # Keep one byte per MinHash value. Collisions can only add candidates.
        signature = (min_hashes * _MIX_32 >> np.uint32(24)).astype(np.uint8)
        return (
            len(shingles),
            sha256(b" ".join(words)).digest()[:20],
            signature.tobytes(),
        )


def least_matches(n_compared: int, threshold: float, min_posterior: float) -> int:
    """Return the fewest matches for which P(similarity >= threshold) is at least `min_posterior`.

    Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass
    above t is the probability of at most m successes in n + 1 trials with success probability t.
    """
    trials = n_compared + 1

    def binomial_pmf(successes: int) -> float:
        log_coefficient = (
            lgamma(trials + 1) - lgamma(successes + 1) - lgamma(trials - successes + 1)
        )
        return exp(
            log_coefficient
            + successes * log(threshold)
            + (trials - successes) * log(1 - threshold)
        )

    return sum(
        cdf < min_posterior for cdf in accumulate(map(binomial_pmf, range(n_compared)))
    )


def _get_hub_pairs(tile: list[dict]) -> tuple[np.ndarray, ...]:
    """Return tile indices pairing each document with each of its `hubs`."""
    index_by_id = {doc["doc_id"]: index for index, doc in enumerate(tile)}
    pairs = [
        (index, index_by_id[hub_id])
        for index, doc in enumerate(tile)
        for hub_id in doc["hubs"]
    ]
    return tuple(np.array(pairs).T)


def _get_probe_pairs(tile: list[dict]) -> tuple[np.ndarray, ...]:
    """Return tile indices pairing each `probe` with its candidates in other components."""
    ids, components, is_probe = (
        _field_to_numpy(tile, name) for name in ("doc_id", "component", "probe")
    )
    pair_mask = ids[:, None] < ids if tile[0]["left"] == tile[0]["right"] else ~is_probe
    return np.nonzero(
        is_probe[:, None] & pair_mask & (components[:, None] != components)
    )


def _field_to_numpy(tile: list[dict], field_name: str) -> np.ndarray:
    return np.array([doc[field_name] for doc in tile])


def _split_words(text: bytes) -> list[bytes]:
    """Lowercase and split into words. On bytes, only A-Z and ASCII whitespace are affected."""
    return text.lower().split()
