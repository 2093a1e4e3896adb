"""Document fingerprints from spot signatures (Theobald et al., 2008).

Stop words such as articles are common in prose but rare in menus, tables and banners. A *signature*
is a stop word (the anchor) together with a chain of the content words that follow it, so the set
of signatures captures a page's main text and ignores its boilerplate.

    spots = SpotSignatures()
    documents.select("doc_id", spots.fingerprint("text"))
    cluster_duplicates(documents, spots)
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName
from thermolake.llm import arrays
from thermolake.llm.duplicates import TOLERANCE
from thermolake.llm.texts import TextBuffer, to_string_array, map_text_chunks

# Stop words by language: articles, auxiliaries and common prepositions, conjunctions and pronouns.
COMMON_WORDS = {
    "de": "als auch auf das dem den der des die ein eine für ist mit nicht sich sind und von zu",
    "en": "a an and are as at be by for from has have in is it of on that the this to was with",
    "es": "al con de del el en es la las los no para por que se son su un una y",
    "fr": "au avec dans de des du en est et la le les par pour que qui sont sur un une",
}

# Each signature is encoded as eight characters from this 64-character alphabet.
_ALPHABET = np.frombuffer(
    (string.ascii_letters + string.digits + "-_").encode(), np.uint8
)
_SIGNATURE_WIDTH = 8


@dataclass(frozen=True)
class SpotSignatures:
    """Computes and compares spot signature fingerprints.

    A chain takes every ``distance``-th content word after its anchor, up to ``chain_length`` words.

    Case and punctuation are ignored, and chains stop at the end of the text. If a text would have
    no signatures, such as a list or a text in another language, every word is used as an anchor.
    A text without words is hashed whole into a single signature. Null and empty texts have an
    empty fingerprint.

    Two texts *match* if the Jaccard similarity of their signatures is at least ``threshold``.
    """

    anchors: frozenset[str] = frozenset(" ".join(COMMON_WORDS.values()).split())
    distance: int = 1
    chain_length: int = 3
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if min(self.distance, self.chain_length) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "distance and chain_length must be positive, and threshold in (0, 1]"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the distinct signatures of the whole text as one string, sorted by hash."""
        return map_text_chunks(self._fingerprints, text, "STRING")

    def length_band(self, fingerprint: ColumnOrName) -> Column:
        """Return the band for the signature count. Matches are in the same or an adjacent band."""
        return self._band(_count_signatures(fingerprint))

    def likeness(
        self, left: ColumnOrName, right: ColumnOrName, min_similarity: float = 0.0
    ) -> Column:
        """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

        Pairs whose lengths alone rule out ``min_similarity`` score 0 without being compared.
        """
        sizes = _count_signatures(left), _count_signatures(right)
        union_size = F.size(F.array_union(self.elements(left), self.elements(right)))
        return (
            F.when(F.greatest(*sizes) == 0, 1.0)
            .when(
                F.least(*sizes) < F.greatest(*sizes) * (min_similarity - TOLERANCE), 0.0
            )
            .otherwise((sizes[0] + sizes[1]) / union_size - 1)
        )

    def are_similar(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return whether two fingerprints match."""
        within_one_band = F.abs(self.length_band(left) - self.length_band(right)) <= 1
        similarity = self.likeness(left, right, self.threshold)
        return within_one_band & (similarity >= self.threshold - TOLERANCE)

    def content(self, text: Column) -> Column:
        return self.fingerprint(text)

    def elements(self, content: ColumnOrName) -> Column:
        return F.regexp_extract_all(content, F.lit(f".{{{_SIGNATURE_WIDTH}}}"), 0)

    def postings(self, element: Column, size: Column) -> Column:
        """Return a signature's inverted index keys for the text's length band and the next one."""
        band = self._band(size)
        return F.array(F.xxhash64(element, band), F.xxhash64(element, band + 1))

    def _band(self, size: Column) -> Column:
        width = TOLERANCE - math.log(self.threshold - TOLERANCE)
        return F.floor(F.log(F.greatest(size, F.lit(1))) / width)

    def _fingerprints(self, strings: pa.Array) -> pa.Array:
        signatures, text_ids = self._signatures(strings)
        text_ids = text_ids.astype(np.min_scalar_type(len(strings)))
        order = np.argsort(signatures)
        order = order[np.argsort(text_ids[order], kind="stable")]
        signatures = signatures[order]
        text_ids = text_ids[order]
        is_first = arrays.is_run_start(text_ids, signatures)
        digits = (
            signatures[is_first, None] >> np.arange(42, -1, -6, dtype=np.int64) & 63
        )
        counts = np.bincount(text_ids[is_first], minlength=len(strings))
        return to_string_array(
            _ALPHABET[digits.ravel()],
            _SIGNATURE_WIDTH * arrays.counts_to_offsets(counts),
        )

    def _signatures(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 48-bit hash of every signature and the index of the text it came from."""
        words = TextBuffer.lower_case(strings).words()
        hashes = words.hashes()
        text_ids = arrays.offsets_to_segment_ids(words.offsets)
        anchor_hashes = (
            TextBuffer.lower_case(pa.array([" ".join(self.anchors)])).words().hashes()
        )
        is_content = ~pc.is_in(hashes, pa.array(anchor_hashes)).to_numpy(
            zero_copy_only=False
        )
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        content_offsets = arrays.counts_to_offsets(is_content)
        last_content = content_offsets[1:] - 1
        content_end = content_offsets[words.offsets[1:]][text_ids]

        is_chain_start = ~is_content & (last_content + self.distance < content_end)
        is_chain_start |= (arrays.sums(is_chain_start, words.offsets) == 0)[text_ids]
        chains = hashes[is_chain_start]
        positions = last_content[is_chain_start]
        ends = content_end[is_chain_start]
        for _ in range(self.chain_length):
            positions += self.distance
            chains = (
                arrays.mix64(chains)
                ^ content_hashes[np.where(positions < ends, positions, -1)]
            )

        wordless_ids = np.flatnonzero(
            (words.counts == 0) & (np.diff(words.texts.offsets) > 0)
        )
        wordless_texts = TextBuffer.of(strings.take(wordless_ids))
        signatures = arrays.mix64(
            np.concatenate([chains, wordless_texts.hashes()])
        ) >> np.uint64(16)
        return signatures.view(np.int64), np.concatenate(
            [text_ids[is_chain_start], wordless_ids]
        )


def _count_signatures(fingerprint: ColumnOrName) -> Column:
    return (F.octet_length(fingerprint) / _SIGNATURE_WIDTH).cast("bigint")
