"""Template mining and severity classification for log message text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions import severity, text
from signalyard.functions.sql import aggregate, extend, quote, select
from signalyard.operators.joins import lookup_join
from signalyard.workspace import checkpoint, checkpoint_and_measure, write_and_measure

WILDCARD = "<*>"

# Minimum severity number of each band, in ascending order.
SEVERITY_BANDS = {"low": 1, "warning": severity.WARNING, "error": severity.ERROR}

# Words are hashed into this many features, which limits the broadcast severity model to a few megabytes.
_NUM_FEATURES = 1 << 18

# Matches a number, ID or address: a token containing a digit, or a long token of only hexadecimal letters.
_VARIABLE_PATTERN = (
    r"(?<![A-Za-z0-9])(?:[A-Za-z]*+[0-9][A-Za-z0-9]*+|[a-f]{8,}+(?![A-Za-z0-9]))"
)

# Templates are tokenized into wildcards, words and the separators between them.
_WORD_PATTERN = r"\p{L}+"
_TOKEN_PATTERN = rf"(?s)<\*>|{_WORD_PATTERN}|[^\p{{L}}<]+|."


def _mask_variables(body: str) -> str:
    return text.regex_replace(
        body, rf"{_VARIABLE_PATTERN}(?:[-.:_]{_VARIABLE_PATTERN})*+", WILDCARD
    )


def severity_band(severity_number: str) -> str:
    """Map a severity number to its band, or to null if the number is 0 or null."""
    branches = " ".join(
        f"WHEN {severity_number} >= {threshold} THEN '{band}'"
        for band, threshold in reversed(SEVERITY_BANDS.items())
    )
    return f"CASE {branches} END"


def _extract_features(messages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per message and distinct word, hashed into ``feature`` (null for a message without words)."""
    words = f"regexp_extract_all(lower({_mask_variables('body')}), {quote(_WORD_PATTERN)}, 0)"
    exploded = messages.selectExpr(
        *passthrough_columns, f"explode_outer(array_distinct({words})) AS word"
    )
    return select(
        exploded,
        *passthrough_columns,
        feature=f"IF(word IS NULL, NULL, pmod(hash(word), {_NUM_FEATURES}))",
    )


def train_severity_model(messages: DataFrame) -> DataFrame:
    """Train a naive Bayes model on ``body`` and ``band``, returning a log-likelihood per hashed word and band.

    Priors are uniform so that class imbalance does not suppress the rare error band. Weights are integers so that
    their sums, and thus predictions, do not depend on summation order. A band without examples has null weights.
    """
    features = _extract_features(messages, "band").where("feature IS NOT NULL")
    counts, totals = checkpoint_and_measure(
        aggregate(
            features,
            ["feature"],
            **{band: f"count_if(band = '{band}')" for band in SEVERITY_BANDS},
        ),
        words="count(*)",
        **{band: f"coalesce(sum({band}), 0)" for band in SEVERITY_BANDS},
    )
    # Smooth relative frequencies rather than counts, so bands are treated equally regardless of sample size.
    smoothing = f"0.001D / {max(totals.words, 1)}"
    weights = {
        band: f"CAST(1e6 * ln(try_divide({band}, {totals[band]}) + {smoothing}) AS BIGINT)"
        for band in SEVERITY_BANDS
    }
    return select(counts, "feature", **weights)


def predict_band(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``body`` with ``predicted_band``, defaulting to ``low`` for text with no known words.

    The remaining columns must uniquely identify a message.
    """
    key_columns = [name for name in messages.columns if name != "body"]
    feature_weights = _extract_features(messages, *key_columns).join(
        F.broadcast(model), "feature", "left"
    )
    scores = aggregate(
        feature_weights,
        key_columns,
        **{f"_{band}": f"sum({band})" for band in SEVERITY_BANDS},
    )
    max_score = f"greatest({', '.join(f'_{band}' for band in SEVERITY_BANDS)})"
    branches = " ".join(f"WHEN _{band} THEN '{band}'" for band in SEVERITY_BANDS)
    return select(
        scores,
        *key_columns,
        predicted_band=f"CASE {max_score} {branches} ELSE 'low' END",
    )


def with_templates(messages: DataFrame, min_variants: int = 4) -> DataFrame:
    """Replace ``body`` with its ``template``: the text with variable parts replaced by ``<*>``.

    Numbers and IDs are masked by regex. Variable words are learned from the data: if at least ``min_variants``
    lines differ in just one word, that word is a parameter. This repeats until convergence to handle lines
    with several parameters. Templates are learned per line, and consecutive duplicate lines are collapsed,
    so stack traces of any depth share a template.
    """
    passthrough_columns = [name for name in messages.columns if name != "body"]
    masked = checkpoint(
        extend(
            select(messages, *passthrough_columns, _text=_mask_variables("body")),
            _message="sha1(_text)",
        )
    )
    distinct_texts = masked.select("_message", "_text").distinct()
    lines = checkpoint(
        distinct_texts.selectExpr(
            "_message", r"posexplode(split(_text, '\n')) AS (line_no, line)"
        )
    )

    line_templates = select(lines.select("line").distinct(), "line", template="line")
    while True:
        changes = _generalize_templates(
            line_templates.select("template").distinct(), min_variants
        )
        line_templates, stats = write_and_measure(
            lookup_join(line_templates, changes, ["template"]), changed="count(general)"
        )
        line_templates = select(
            line_templates, "line", template="coalesce(general, template)"
        )
        if not stats.changed:
            break

    # Each group collects only the lines of a single message.
    ordered_lines = "sort_array(collect_list(struct(line_no, template))).template"
    reassembled = aggregate(
        lookup_join(lines, line_templates, ["line"]), ["_message"], lines=ordered_lines
    )
    collapsed_lines = "filter(lines, (_line, _at) -> NOT _line <=> get(lines, _at - 1))"
    templates = select(
        reassembled, "_message", template=rf"array_join({collapsed_lines}, '\n')"
    )
    return lookup_join(masked.drop("_text"), templates, ["_message"]).drop("_message")


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return each distinct ``template`` that has a newly detected parameter, along with its ``general`` form.

    Hashing avoids pairwise comparison. A line's fingerprint is the XOR of its (token, position) hashes, so
    XORing one hash back out gives a key for the line with that position masked. Lines that differ in only
    that word share the key and are grouped together.
    """
    tokenized = extend(
        templates, tokens=f"regexp_extract_all(template, {quote(_TOKEN_PATTERN)}, 0)"
    )
    hashes = "transform(tokens, (_token, _at) -> xxhash64(_token, _at))"
    fingerprinted = checkpoint(
        extend(
            tokenized,
            fingerprint=f"aggregate({hashes}, 0L, (_all, _hash) -> _all ^ _hash)",
        )
    )

    tokens = fingerprinted.selectExpr(
        "fingerprint", "posexplode(tokens) AS (place, token)"
    )
    is_wildcard = f"token = '{WILDCARD}'"
    candidates = extend(
        tokens.where(f"{is_wildcard} OR {text.full_match('token', _WORD_PATTERN)}"),
        hole="fingerprint ^ xxhash64(token, place)",
    )
    # If any line in the group already has a wildcard at this position, it is a parameter regardless of min_variants.
    variants = aggregate(
        candidates, ["hole"], variants="count(*)", known=f"any({is_wildcard})"
    )
    parameters = variants.where(f"variants >= {min_variants} OR known AND variants > 1")
    parameter_tokens = lookup_join(
        candidates.where(f"NOT {is_wildcard}"), parameters, ["hole"], "left_semi"
    )

    # Each group collects only the parameter positions of a single line.
    positions = aggregate(
        parameter_tokens, ["fingerprint"], places="collect_list(place)"
    )
    masked_tokens = f"transform(tokens, (_token, _at) -> IF(array_contains(places, _at), '{WILDCARD}', _token))"
    changes = select(
        fingerprinted.join(positions, "fingerprint"),
        "template",
        general=f"array_join({masked_tokens}, '')",
    )
    # Require at least one literal word, or all short lines would collapse into a single template.
    return changes.where(f"general RLIKE {quote(_WORD_PATTERN)}")


def with_template_usage(messages: DataFrame) -> DataFrame:
    """Add a stable ``template_id`` along with each template's entry count and first-seen time."""
    with_ids = checkpoint(extend(messages, template_id="substr(sha1(template), 1, 16)"))
    usage_aggs = {
        "template_entries": "count(*)",
        "first_seen_unix_nano": "min(time_unix_nano)",
    }
    with_usage = lookup_join(
        with_ids, aggregate(with_ids, ["template_id"], **usage_aggs), ["template_id"]
    )
    return with_usage.select(*with_ids.columns, *usage_aggs)
