"""Standardize and parse street lines using a dictionary of (abbreviation, full_word).

Each distinct line is processed once. The dictionary is joined on tokens, so it can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions.rules import first_matching_rule
from patientfold.functions.streets import normalize_token
from patientfold.functions.text import (
    empty_to_null,
    fold_accents,
    title_case,
    split_on_whitespace,
)
from patientfold.operators.skew import balanced_join
from patientfold.sources.scratch import materialize

# House number suffixes.
REPETITION_WORDS = ("bis", "ter")

# Lowercase, unaccented words that are not street types: words that start an address complement, titles
# that are part of a street name, and particles.
COMPLEMENT_WORDS = (
    "appartement",
    "batiment",
    "bp",
    "chez",
    "entree",
    "escalier",
    "etage",
    "porte",
    "residence",
)
TITLE_WORDS = (
    "docteur",
    "general",
    "marechal",
    "president",
    "professeur",
    "saint",
    "sainte",
)
PARTICLES = ("de", "des", "du", "la", "le", "les")

# Matches a quoted name, a separator, a number attached to a word (except ordinals), or any other token up to a dot.
_TOKEN_PATTERN = (
    r'"[^"]*"|[,;\n]|\d++(?=\p{L}{3})(?![EÈ][mr]e)|[^\p{IsWhite_Space},;.]+\.?'
)

# A line is encoded as one tag letter per token: Separator, Number, Year, Repetition word or single letter,
# street Type, Guessed street type, Complement word, Quoted name, Particle or any other Word.
# Each layout pattern splits that tag sequence into the nine parts of `_ROLES`; the first match is used.
_ROLES = (
    "complement",
    "number",
    "complement",
    "type",
    "name",
    "type",
    "complement",
    "number",
    "complement",
)
_NUMBER_PATTERN = "(?<![CP])[NY]R?"
_TRAILING_NUMBER_PATTERN = "(?:(S?)((?<!P)NR?))?([SC].*)?"
_LAYOUT_PATTERNS = (
    f"(.*?)({_NUMBER_PATTERN})(S?|S?C[^T]*?)([TG])([^SC]+)()()()(.*)",
    f"(.*?)()()(T|(?<![^S])G)([^SCN][^SC]*?)(){_TRAILING_NUMBER_PATTERN}",
    f"(.*?)(?<![^S])(?:({_NUMBER_PATTERN})(S?))?()([^SC]+?)(T?){_TRAILING_NUMBER_PATTERN}",
    "(.*)()()()()()()()()",
)


def get_distinct_lines(raw_addresses: DataFrame) -> DataFrame:
    """Return the distinct non-null street lines with their counts, as (raw_line, n_rows)."""
    lines = raw_addresses.filter("ligne_adresse IS NOT NULL").selectExpr(
        "ligne_adresse AS raw_line"
    )
    return lines.groupBy("raw_line").agg(F.expr("count(*) AS n_rows"))


def expand_abbreviations(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Title-case each line, expand the tokens found in the dictionary, and join the tokens with single spaces."""
    tokens = lines.select(
        "*",
        F.posexplode_outer(split_on_whitespace(title_case("raw_line"))).alias(
            "position", "token"
        ),
    )
    tokens = tokens.withColumn("abbreviation", normalize_token(F.col("token")))
    return (
        balanced_join(tokens, dictionary, ["abbreviation"], "left")
        .groupBy("raw_line", "n_rows")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, coalesce(full_word, token) AS word))) AS tokens"
            ),
            F.expr("int(count(full_word)) AS n_expanded"),
        )
        .selectExpr(
            "raw_line",
            "if(tokens[0].word IS NULL, NULL, array_join(tokens.word, ' ')) AS line",
            "n_expanded",
            "n_rows",
        )
    )


def find_abbreviation_candidates(
    lines: DataFrame, dictionary: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` most frequent unknown words of up to five letters in the street type position."""
    tokens = split_on_whitespace(
        F.regexp_replace(F.lower("raw_line"), r"\.(?!\P{IsWhite_Space})", "")
    )
    alphabetic_tokens = F.filter(
        tokens,
        lambda token: token.rlike(r"\A\p{L}+\z") & ~token.isin(*REPETITION_WORDS),
    )
    known_words = dictionary.selectExpr(
        "explode(array(abbreviation, lower(full_word))) AS word"
    )
    return (
        lines.select("*", F.explode(F.slice(alphabetic_tokens, 1, 1)).alias("word"))
        .filter("length(word) <= 5")
        .groupBy("word")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("min(raw_line) AS example_line"))
        .join(known_words, "word", "anti")
        .orderBy(F.desc("n_rows"), "word")
        .limit(top_n)
    )


def parse_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parse each line into `house_number`, `street_type`, `street_name` and `complement`, in any input order.

    Misspelled and unknown street types are inferred by fuzzy matching and flagged by `type_guessed`.
    No word is dropped: anything that is not a number, type or name goes to the complement.
    """
    token_array = F.regexp_extract_all(title_case("raw_line"), F.lit(_TOKEN_PATTERN), 0)
    tokens = lines.select(
        "*", F.posexplode_outer(token_array).alias("position", "token")
    )
    tokens = materialize(
        tokens.withColumn("form", _normalize_token(F.col("token"))), "tokens"
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("position", "token", "full_word", "kind"))
    )
    tagged_lines = (
        balanced_join(tokens, _build_vocabulary(tokens, dictionary), ["form"], "left")
        .withColumn("kind", _classify_token())
        .groupBy("raw_line", "n_rows")
        .agg(sorted_tokens.alias("tokens"))
    )
    role_exprs = ", ".join(
        f"array_repeat('{role}', length(parts[{index}]))"
        for index, role in enumerate(_ROLES)
    )
    return (
        tagged_lines.select(
            "*",
            F.explode(F.array(_split_by_layout(F.array_join("tokens.kind", "")))).alias(
                "parts"
            ),
        )
        .withColumn("roles", F.expr(f"concat({role_exprs})"))
        .select(
            "raw_line",
            _extract_role_text("number", "token.token").alias("house_number"),
            _extract_role_text("type", "token.full_word").alias("street_type"),
            _extract_role_text(
                "name", "if(token.kind = 'W', token.full_word, NULL)"
            ).alias("street_name"),
            _clean_complement(
                _extract_role_text(
                    "complement",
                    "CASE token.kind WHEN 'S' THEN ',' WHEN 'C' THEN token.full_word END",
                )
            ),
            F.expr(
                "exists(arrays_zip(roles, tokens), t -> t.roles = 'type' AND t.tokens.kind = 'G') AS type_guessed"
            ),
            "n_rows",
        )
    )


def _normalize_token(token: Column) -> Column:
    return fold_accents(normalize_token(token))


def _build_vocabulary(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return (form, full_word, listed_kind) for dictionary words and unknown forms that fuzzy-match a street type.

    A form matches a type if it is within a small edit distance, or is a short subsequence of its
    letters. Multiple matches are ranked by edit distance, then by the type's frequency in the data.
    """
    kind_rules = {
        "C": F.col("full_form").isin(*COMPLEMENT_WORDS),
        "W": F.col("full_form").isin(*TITLE_WORDS),
    }
    dictionary_forms = (
        dictionary.withColumn("full_form", _normalize_token(F.col("full_word")))
        .withColumn(
            "form",
            F.explode(F.array(_normalize_token(F.col("abbreviation")), "full_form")),
        )
        .groupBy("form")
        .agg(F.expr("min(struct(full_word, full_form)) AS entry"))
        .select("form", "entry.*")
        .withColumn("listed_kind", first_matching_rule(kind_rules, otherwise="T"))
    )
    form_counts = (
        tokens.groupBy("form")
        .agg(F.expr("sum(n_rows) AS n_uses"))
        .join(dictionary_forms, "form", "full")
    )
    form_counts = materialize(form_counts, "forms")
    street_types = (
        form_counts.filter("listed_kind = 'T'")
        .groupBy("full_word", "full_form")
        .agg(F.expr("sum(n_uses) AS n_type_uses"))
    )
    unknown_forms = form_counts.filter(
        F.isnull("listed_kind") & F.col("form").rlike(r"\A[a-z][a-z-]+\z")
    ).select("form")
    blocking_key_template = (
        "explode(array(left({0}, 1) || '-', '-' || right({0}, 1))) AS shared_end"
    )
    match_condition = """distance = 1
        OR (distance = 2 AND (length(full_form) > 6 OR sort_array(split(form, '')) = sort_array(split(full_form, ''))))
        OR (length(form) <= 5 AND full_form LIKE regexp_replace(form, '(.)', '$1%'))"""
    fuzzy_matches = (
        unknown_forms.selectExpr("form", blocking_key_template.format("form"))
        .join(
            street_types.selectExpr("*", blocking_key_template.format("full_form")),
            "shared_end",
        )
        .withColumn("distance", F.levenshtein("form", "full_form"))
        .filter(match_condition)
        .groupBy("form")
        .agg(
            F.expr(
                "min(struct(least(distance, 2), -coalesce(n_type_uses, 0), full_word)).full_word"
            ),
            F.lit("G"),
        )
    )
    known_forms = form_counts.filter("listed_kind IS NOT NULL").select(
        "form", "full_word", "listed_kind"
    )
    return materialize(known_forms.union(fuzzy_matches), "vocabulary")


def _classify_token() -> Column:
    token, form = F.col("token"), F.col("form")
    kind_rules = {
        "S": token.isNull() | token.isin(",", ";", "\n", "-"),
        "Q": token.startswith('"'),
        "Y": form.rlike(r"\A(?:1[789]|20)\d\d\z"),
        "N": form.rlike(r"\A\d{1,5}(?:[a-z]|[-/]\d{1,5})?\z"),
        "P": form.isin(*PARTICLES),
        "R": form.isin(*REPETITION_WORDS)
        | (form.rlike(r"\A[a-z]\z") & F.isnull("listed_kind")),
        "C": form.isin(*COMPLEMENT_WORDS),
    }
    return F.coalesce(first_matching_rule(kind_rules), "listed_kind", F.lit("W"))


def _split_by_layout(tags: Column) -> Column:
    """Split a tag sequence into the parts of `_ROLES`. A complement word after a type or particle counts as a name."""
    tags = F.regexp_replace(tags, "(?<=[TP])C", "W")
    replacement = "|".join(f"${group + 1}" for group in range(len(_ROLES)))
    patterns = [rf"\A{layout}\z" for layout in _LAYOUT_PATTERNS]
    layout_matches = (
        F.when(tags.rlike(pattern), F.regexp_replace(tags, pattern, replacement))
        for pattern in patterns
    )
    return F.split(F.coalesce(*layout_matches), r"\|")


def _extract_role_text(role: str, standard_spelling: str) -> Column:
    """Concatenate the tokens assigned to `role`, using `standard_spelling` and falling back to the token itself."""
    spelling_expr = (
        f"if(roles[i] = '{role}', coalesce({standard_spelling}, token.token), NULL)"
    )
    return F.expr(
        f"nullif(array_join(transform(tokens, (token, i) -> {spelling_expr}), ' '), '')"
    )


def _clean_complement(complement: Column) -> Column:
    return empty_to_null(
        F.btrim(F.regexp_replace(complement, " ?,[ ,]*", ", "), F.lit(", "))
    ).alias("complement")
