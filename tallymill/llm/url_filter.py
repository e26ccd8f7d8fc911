"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model uses only URL features: lengths, depth, digit ratios, entropy, query parameters, and the
block rate of labelled URLs with the same host suffix, top-level directory or file extension.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.columns import wrap_row, let, unwrap_row
from tallymill.llm.spreading import sample_by_hash
from tallymill.storage import materialize_table

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Minimum number of labelled URLs to target-encode a suffix, and the smoothing weight of the overall
# block rate. Without both, a URL's own label would leak into its suffix features.
_SUFFIX_SUPPORT = 10


@dataclass(frozen=True)
class Rule:
    """An allow or block `verdict` for URLs under a `path` prefix on a `host` or its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Like `example.com/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The fitted `trees`, the `suffixes` lookup table and the `block_rate` of the labelled URLs.

    If either class has no training examples, `trees` is None and every URL's risk is `block_rate`.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?` or `#`; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return training examples (`url`, `blocked`) for the `pages` that match a rule."""
    verdicts = _parse_urls(pages).select(
        "url", _match_longest_rule(rules)["verdict"].alias("verdict")
    )
    return verdicts.dropna().select("url", (col("verdict") == "block").alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_urls: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit `num_trees` boosted trees to at most `max_urls` distinct URLs from `labelled` (`url`, `blocked`).

    Rows with a null URL or label are ignored, and conflicting labels resolve to blocked.
    """
    urls = labelled.select("url", col("blocked").cast("double")).dropna().groupBy("url")
    urls = materialize_table(urls.agg(F.max("blocked").alias("label")), "labelled-urls")
    sampled_urls = sample_by_hash(urls, xxhash64("url", lit(seed)), max_urls)
    sample = materialize_table(
        _parse_urls(sampled_urls).select("url", "host", "path", "row.label"),
        "url-sample",
    )
    block_rate = sample.agg(avg("label")).first()[0] or 0.0

    by_suffix = sample.select(
        explode(array(*_suffix_hashes())).alias("suffix"), "label"
    ).groupBy("suffix")
    smoothed_rate = (F.sum("label") + _SUFFIX_SUPPORT * block_rate) / (
        count("*") + _SUFFIX_SUPPORT
    )
    suffixes = by_suffix.agg(
        struct(smoothed_rate.alias("rate"), count("*").alias("urls")).alias("seen")
    )
    suffixes = materialize_table(
        suffixes.filter(col("seen.urls") >= _SUFFIX_SUPPORT), "url-suffixes"
    )
    if block_rate in (0.0, 1.0):
        return UrlModel(None, suffixes, block_rate)

    examples = materialize_table(
        _with_features(sample, suffixes, block_rate).select("features", "label"),
        "url-features",
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=seed,
    )
    return UrlModel(classifier.fit(examples), suffixes, block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Add `host`, `path`, `rule`, `risk` and `verdict` to every row of `pages`, based on its `url`.

    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches,
    `rule` is null and the URL is blocked if the model's `risk` exceeds 0.5. Null URLs are treated as
    empty strings, duplicate rows get the same result, and empty input produces empty output.
    """
    parsed = _parse_urls(pages).withColumn("rule", _match_longest_rule(rules))
    risk = lit(model.block_rate)
    if model.trees:
        parsed = model.trees.transform(
            _with_features(parsed, model.suffixes, model.block_rate)
        )
        risk = vector_to_array(col("probability"))[1]
    return unwrap_row(
        parsed.withColumn("risk", risk),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(
            "rule.verdict", when(col("risk") > 0.5, "block").otherwise("allow")
        ),
        risk=col("risk"),
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the characters in `text`, in bits; 0 for an empty string."""

    def compute_entropy(sorted_chars: Column) -> Column:
        run_ends = transform(
            sorted_chars,
            lambda char, i: when(~char.eqNullSafe(get(sorted_chars, i + 1)), i + 1),
        )
        probabilities = let(
            array_compact(run_ends),
            lambda ends: transform(
                ends,
                lambda end, i: (end - zeroifnull(get(ends, i - 1)))
                / size(sorted_chars),
            ),
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(sort_array(regexp_extract_all(text, lit("(?s)."), 0)), compute_entropy)


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce(col("url"), lit(""))
    return wrap_row(pages, url=url, host=extract_host(url), path=extract_path(url))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith("." + rule.host.lower())
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _suffix_hashes() -> list[Column]:
    """Hash the last one, two and three host labels, the top-level directory and the file extension."""
    parts = [
        *(substring_index("host", ".", -num_labels) for num_labels in (1, 2, 3)),
        regexp_extract("path", r"^/([^/]*)/", 1),
        lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)),
    ]
    return [xxhash64(lit(i), part) for i, part in enumerate(parts)]


def _with_features(
    parsed: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    def count_matches(text: str | Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    features = [
        *(length(text) for text in ("url", "host", "path", query)),
        count_matches("path", "[^/]+"),
        count_matches("host", r"\."),
        count_matches("host", "-"),
        count_matches(query, "[^&]+"),
        *(
            count_matches(text, "[0-9]") / greatest(length(text), lit(1))
            for text in ("url", "host")
        ),
        *(entropy(col(text)) for text in ("url", "host")),
    ]
    for i, suffix_hash in enumerate(_suffix_hashes()):
        # Safe to broadcast: the table has at most one fixed-width row per two URLs in the bounded sample.
        lookup = broadcast(suffixes.toDF(f"suffix_{i}", f"seen_{i}"))
        parsed = parsed.join(lookup, suffix_hash == col(f"suffix_{i}"), "left")
        stats = col(f"seen_{i}")
        features += [
            coalesce(stats["rate"], lit(block_rate)),
            zeroifnull(stats["urls"]),
        ]
    return parsed.withColumn(
        "features", array_to_vector(array(*(f.cast("double") for f in features)))
    )
