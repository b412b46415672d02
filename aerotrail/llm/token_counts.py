"""Token counts of a text's sections, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see. So a
document is encoded once, each token gets the stretch of text that it covers,
and a merge of the two sorted lists of stretches gives every token its section.
A token that crosses a boundary goes to the section that holds most of its
bytes, on a tie to the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.llm.common import with_text_ids
from aerotrail.llm.encoding import encoder, shared_vocabulary


def owners(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token, both given by where they end; sections join without gaps.

    A token belongs where most of it lies, on a tie to the earlier section. A
    token over three or more sections may belong to one in the middle.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    owner = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    for i in np.flatnonzero(last > owner):
        sections = np.arange(owner[i], last[i] + 1)
        low = np.maximum(starts[i], np.concatenate([[0], section_ends])[sections])
        owner[i] = sections[np.argmax(np.minimum(token_ends[i], section_ends[sections]) - low)]
    return owner


def count_section_tokens(
    docs: DataFrame, sections: list[str] | None = None, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``section_tokens`` for every row.

    ``sections`` names text columns that are encoded as one text, joined by line
    breaks, which count to the column before them. Without it the sections are
    the lines of ``text``, each with its line break. The counts add up to
    ``n_tokens``. A null or empty text has no tokens and one section.
    """
    sent = shared_vocabulary(docs.sparkSession, vocabulary)
    fields = F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in sections or [text]))
    split = sections is None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(sent.value)
        for batch in batches:
            totals, counts = [], []
            for parts in batch["fields"]:
                whole = "\n".join(parts)
                lengths = [len(p.encode("utf-8", "surrogatepass")) + 1 for p in (whole.split("\n") if split else parts)]
                ends = np.cumsum(lengths)
                ends[-1] -= 1
                token_ends = np.cumsum(coder.byte_lengths[coder.encode(whole)])
                totals.append(len(token_ends))
                found = owners(token_ends, ends) if len(token_ends) else np.zeros(0, np.int64)
                counts.append(np.bincount(found, minlength=len(ends)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": totals, "section_tokens": counts})

    rows, kind = with_text_ids(docs.select(F.col(doc_id).alias("doc_id"), fields.alias("fields")), "doc_id")
    counted = rows.mapInPandas(count, "doc_id string, n_tokens long, section_tokens array<long>")
    return counted.withColumn("doc_id", F.col("doc_id").cast(kind))
