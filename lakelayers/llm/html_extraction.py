"""Main text extraction that removes the lines a web page shares with a neighbour on its site."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from os.path import commonprefix

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.alignment import longest_common_subsequence
from lakelayers.llm.ordering import with_neighbours
from lakelayers.llm.page_lines import Line, extract_lines
from lakelayers.llm.urls import url_host, url_path
from lakelayers.operators.skew import salted_join
from lakelayers.scratch import materialize

_DUPLICATE_PAGE_THRESHOLD = 0.9
_OPENING_BONUS = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and number of `shared_lines`.

    Paths are sorted within each host, and each page is paired with the adjacent path that shares
    the longer prefix with its own, preferring the earlier one on a tie. The two pages' lines are
    aligned by longest common subsequence, and shared lines are removed as the site template. If a
    neighbour duplicates the article itself, the other neighbour is used.

    Menus, ads and comments that vary between pages are not caught this way, so the markup is also
    used: lines marked as boilerplate are dropped, and paragraphs of a declared article are kept
    even if shared. The remaining lines are joined with a single space.

    Pages with null or empty HTML get an empty text and are never used as neighbours. A page with
    no host, or the only page on its host, is cleaned using its markup alone. Pages with the same
    path are never paired with each other, and the one with the lowest id represents that path.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns
    an empty result.
    """
    url = F.col("url")
    location = F.struct(url_host(url).alias("host"), url_path(url).alias("path"))
    pages = pages.select("page_id", "url", "html", location.alias("place"))

    @F.arrow_udf("binary")
    def extract_compressed_lines(htmls: pa.Array) -> pa.Array:
        """Extract and compress each page's lines, which are far cheaper to shuffle than HTML."""
        compress = zstandard.ZstdCompressor(level=1).compress
        encoded = (
            json.dumps(extract_lines(html.as_py() or "")).encode() for html in htmls
        )
        return pa.array(map(compress, encoded), pa.binary())

    @F.arrow_udf("text STRING, shared_lines BIGINT")
    def extract_text(
        compressed: pa.Array, paths: pa.Array, adjacent: pa.Array
    ) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = []
        counts = []
        for blob, path, neighbours in zip(
            compressed, paths.to_pylist(), adjacent.to_pylist()
        ):
            lines = [Line(*fields) for fields in json.loads(decompress(blob.as_py()))]
            nearest_first = sorted(
                neighbours, key=lambda page: -len(commonprefix([path, page["path"]]))
            )
            shared = find_template_lines(
                lines, [page["lines"] for page in nearest_first]
            )
            texts.append(strip_boilerplate(lines, shared))
            counts.append(len(shared))
        columns = pa.array(texts, pa.string()), pa.array(counts, pa.int64())
        return pa.StructArray.from_arrays(columns, ["text", "shared_lines"])

    parsed = pages.select(
        "page_id", "url", "place", extract_compressed_lines("html").alias("lines")
    )
    paired = salted_join(
        parsed, _find_adjacent_pages(pages), "place", "left", census=pages
    )
    result = extract_text(
        "lines", "place.path", F.array_compact(F.array("previous", "next"))
    )
    return paired.withColumn("result", result).select("page_id", "url", "result.*")


def fingerprint_lines(lines: Sequence[Line]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line.text) >> 1 for line in lines]


def find_template_lines(
    lines: Sequence[Line], neighbours: Sequence[Sequence[int]]
) -> set[int]:
    """Return the indices of lines shared with the first neighbour that is not a duplicate page."""
    fingerprints = fingerprint_lines(lines)
    content = {index: line for index, line in enumerate(lines) if not line.is_furniture}
    headlines = {index for index, line in content.items() if line.is_headline}
    content_length = sum(len(line.text) for line in content.values())
    for neighbour in neighbours:
        shared = set(longest_common_subsequence(fingerprints, neighbour))
        shared_length = sum(
            len(content[index].text) for index in shared & content.keys()
        )
        if (
            headlines - shared
            or shared_length <= _DUPLICATE_PAGE_THRESHOLD * content_length
        ):
            return shared
    return set()


def strip_boilerplate(lines: Sequence[Line], template: set[int]) -> str:
    """Return the page text without template lines and lines marked as boilerplate."""
    candidates = {
        index: line
        for index, line in enumerate(lines)
        if not line.is_furniture
        and (index not in template or line.in_article and line.is_prose)
    }
    has_article = any(line.in_article for line in candidates.values())
    main_content = (
        candidates
        if has_article or not candidates
        else _find_main_content_range(lines, candidates)
    )
    return " ".join(
        line.text for index, line in candidates.items() if index in main_content
    )


def _find_main_content_range(
    lines: Sequence[Line], candidates: dict[int, Line]
) -> range:
    """Return the line range from the headline to the end of the container with the most text.

    Used when the markup declares no article. Another container (`box`) extends the range if one of
    its first two lines is a paragraph in the same `slot`, unless it directly follows the main
    container without a heading and scored lower only because it does not follow the headline.
    """
    scores = Counter()
    lines_by_box = defaultdict(list)
    for index, line in enumerate(lines):
        scores[line.box] += len(line.text) if index in candidates else 0
        lines_by_box[line.box].append(line)
    headlines = [index for index, line in candidates.items() if line.is_headline][:1]
    # Boost the container right after the headline: comments can be longer than the article, but
    # do not directly follow the headline.
    following = (
        line for index, line in candidates.items() if headlines and index > headlines[0]
    )
    if opening_line := next(following, None):
        scores[opening_line.box] *= _OPENING_BONUS

    best = max(
        candidates.values(),
        key=lambda line: (scores[line.box], not line.is_headline, len(line.text)),
    )
    similar_boxes = {
        box
        for box, box_lines in lines_by_box.items()
        if any(line.slot == best.slot and line.is_prose for line in box_lines[:2])
    }
    end = max(index for index, line in enumerate(lines) if line.box == best.box) + 1
    for line in lines[end : end + 1]:
        outscores_with_bonus = (
            opening_line and _OPENING_BONUS * scores[line.box] > scores[best.box]
        )
        if outscores_with_bonus and line.slot == best.slot:
            similar_boxes.discard(line.box)
    body_indices = [
        index
        for index, line in candidates.items()
        if line.box in similar_boxes or line.box == best.box
    ]
    return range(min(body_indices + headlines), max(body_indices) + 1)


def _find_adjacent_pages(pages: DataFrame) -> DataFrame:
    """Return the `previous` and `next` page (path, line fingerprints) per `place` within a host."""

    @F.arrow_udf("array<bigint>")
    def fingerprint_pages(htmls: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint_lines(extract_lines(html.as_py() or "")) for html in htmls
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    pages_with_host = pages.where(F.col("place.host") != "")
    first_page = F.min(F.struct(F.size("lines") == 0, "page_id", "lines"))
    locations = materialize(
        pages_with_host.select(
            "place.*", "page_id", fingerprint_pages("html").alias("lines")
        )
        .groupBy("host", "path")
        .agg(first_page["lines"].alias("lines"))
        .where(F.size("lines") > 0)
    )
    paired = with_neighbours(
        locations, F.struct("path", "lines"), "path", within=["host"]
    )
    return paired.select(F.struct("host", "path").alias("place"), "previous", "next")
