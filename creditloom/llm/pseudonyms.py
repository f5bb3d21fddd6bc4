"""Replace PII with format-preserving pseudonyms.

Each validated value is permuted within its format by a keyed Feistel network. The mapping is deterministic
and one-to-one across all tasks, and needs no lookup table or shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    conv,
    length,
    lit,
    sha2,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type

from creditloom.llm.arrays import to_list_array, counts_to_offsets
from creditloom.llm.feistel import FeistelCycle
from creditloom.llm.personal_formats import PII_FORMATS

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.creditloom.pseudonymSecret"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def get_pseudonym_key(docs: DataFrame) -> bytes:
    """Return the key configured under ``SECRET_CONF_KEY``, which keeps pseudonyms consistent across corpora.

    If unset, fall back to a digest of all original texts, which is reproducible for the same corpus and cannot
    be derived without the originals. Set the key explicitly if the corpus is small enough to be guessed.
    """
    if secret := docs.sparkSession.conf.get(SECRET_CONF_KEY, None):
        return secret.encode()
    digests = docs.select(sha2(col("text").cast("string"), 256).alias("digest"))
    digest_parts = [
        conv(substring("digest", start, 16), 16, 10).cast("decimal(38, 0)")
        for start in (1, 17, 33, 49)
    ]
    return hashlib.sha256(
        repr(tuple(digests.agg(*map(F.sum, digest_parts)).first())).encode()
    ).digest()


def _candidate_matches(match: re.Match) -> Iterator[re.Match]:
    """Yield the match, then its matching prefixes that end at a space, in case it also consumed the next word."""
    yield match
    end = match.end()
    while (end := match.string.rfind(" ", match.start(), end)) > 0:
        if prefix_match := match.re.fullmatch(match.string, match.start(), end):
            yield prefix_match


def _find_pii_replacements(
    text: str, key: bytes
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) for each PII value, masking it so that later formats cannot match it."""
    for kind, pattern, handler in PII_FORMATS:

        def permute(index: int, domain_size: int, tweak: str = kind) -> int:
            return FeistelCycle(key, tweak, domain_size).step(index)

        masked_parts, last_end, search_pos = [], 0, 0
        while match := pattern.search(text, search_pos):
            search_pos = match.start() + 1
            for candidate in _candidate_matches(match):
                if pseudonym := handler(candidate, permute):
                    yield *candidate.span(), kind, pseudonym
                    masked_parts += text[last_end : candidate.start()], "\0" * len(
                        candidate[0]
                    )
                    last_end = search_pos = candidate.end()
                    break
        text = "".join(masked_parts) + text[last_end:]


def _replace_pii(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    last_end = 0
    output_length = 0
    for start, end, kind, pseudonym in sorted(_find_pii_replacements(text, key)):
        parts += text[last_end:start], pseudonym
        output_length += start - last_end + len(pseudonym)
        spans.append((kind, output_length - len(pseudonym), output_length))
        last_end = end
    return "".join(parts) + text[last_end:], spans


def pseudonymize_text(text: Column, key: bytes) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``spans`` in it (``kind``, 0-based ``start``, ``end``).

    Covers card numbers and IBANs with valid check digits, social security numbers, IPv4 addresses, phone
    numbers, valid dates from 1900 to 2099, email addresses, and secrets assigned to names such as ``password``.
    Dates with slashes are parsed month first where possible. Non-ASCII letters and matches that fail
    validation are left unchanged. When two values overlap, the stricter format takes precedence.
    A null text stays null and has no spans.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def pseudonymize(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        results = [
            _replace_pii(text, key)
            for text in texts.filter(may_contain_pii).to_pylist()
        ]
        pseudonymized = pc.replace_with_mask(
            texts, may_contain_pii, pa.array([text for text, _ in results], texts.type)
        )
        span_counts = np.zeros(len(texts), np.int64)
        span_counts[may_contain_pii.to_numpy(zero_copy_only=False)] = [
            len(spans) for _, spans in results
        ]
        spans = to_list_array(
            counts_to_offsets(span_counts),
            pa.array([span for _, spans in results for span in spans], _SPAN_TYPE),
        )
        return pa.StructArray.from_arrays([pseudonymized, spans], ["text", "spans"])

    return pseudonymize(text.cast("string"))


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text``, keeping all rows and columns. Adjust ``n_chars``, if present, by the change in length."""
    text = pseudonymize_text(docs["text"], key)["text"]
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = docs["n_chars"] + coalesce(
            length(text) - length(docs["text"]), lit(0)
        )
    return docs.withColumns(updates)
