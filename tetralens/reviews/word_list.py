"""Build the lookup table for sentiment scoring and text cleaning from published word lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.operators.frames import create_literal_df, union_all
from tetralens.reviews.cues import BOOSTER_INCREMENT

# English degree adverbs and negations from VADER (Hutto and Gilbert, 2014).
INTENSIFIERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously entirely
    especially exceptionally extremely fabulously flippin flipping frickin fricking friggin frigging
    fucking fully greatly hella highly hugely incredibly intensely majorly more most particularly
    purely quite really remarkably so substantially thoroughly totally tremendously uber
    unbelievably unusually utterly very""".split()
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely
    slightly somewhat sort-of sorta sortof""".split()
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt
    mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom shant
    shouldnt uh-uh uhuh wasnt werent without wont wouldnt""".split()

# Regular English plurals, as (singular suffix, plural suffix).
PLURAL_ENDINGS = (
    ("", "s"),
    ("ch", "ches"),
    ("f", "ves"),
    ("man", "men"),
    ("s", "ses"),
    ("sh", "shes"),
    ("x", "xes"),
    ("y", "ies"),
    ("z", "zes"),
)


def build_word_list(
    lexicon: DataFrame, stopwords: DataFrame, lemmas: DataFrame
) -> DataFrame:
    """Merge ``(word, valence)``, ``(word)`` and ``(word, lemma)`` with the built-in modifiers."""
    modifiers = [
        *[(word, BOOSTER_INCREMENT, False) for word in INTENSIFIERS],
        *[(word, -BOOSTER_INCREMENT, False) for word in DAMPENERS],
        *[(word, None, True) for word in NEGATORS],
    ]
    source_dfs = [
        lexicon,
        create_literal_df(
            lexicon.sparkSession,
            modifiers,
            "word string, boost double, negates boolean",
        ),
        stopwords.withColumn("stops", F.lit(True)),
        lemmas,
    ]
    # Text is lowercased before lookup, so entries with uppercase letters would never match.
    entries = union_all(source_dfs, allow_missing=True).where("word = lower(word)")
    return entries.groupBy("word").agg(
        F.avg("valence").alias("valence"),
        F.max("boost").alias("boost"),
        (F.count_if("negates") > 0).alias("is_negator"),
        (F.count_if("stops") > 0).alias("is_stopword"),
        F.min("lemma").alias("lemma"),
    )


def derive_noun_lemmas(nouns: DataFrame, irregular: DataFrame) -> DataFrame:
    """Derive ``(word, lemma)`` from base forms ``(word)`` and irregular plurals ``(word, lemma)``.

    Suffix rules are skipped for words listed as irregular. If a word has several candidate lemmas,
    the shortest is chosen, with ties broken in favor of the word itself.
    """
    plural_exprs = [
        f"IF(endswith(word, '{singular}'), left(word, length(word) - {len(singular)}) || '{plural}', NULL)"
        for singular, plural in PLURAL_ENDINGS
    ]
    regular = nouns.selectExpr(
        f"explode(array({', '.join(plural_exprs)})) AS plural", "word"
    )
    candidates = union_all(
        [
            nouns.selectExpr("word", "word AS lemma"),
            regular.toDF("word", "lemma").join(irregular, "word", "left_anti"),
            irregular.join(nouns.toDF("lemma"), "lemma", "left_semi"),
        ]
    )
    shortest_lemma = F.expr(
        "min_by(lemma, struct(length(lemma), lemma != word, lemma)) AS lemma"
    )
    return candidates.groupBy("word").agg(shortest_lemma).where("lemma != word")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file whose first two fields are a word and its valence."""
    fields_df = _read_split_lines(spark, path, "\t")
    return fields_df.selectExpr("fields[0] AS word", "double(fields[1]) AS valence")


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read the first word of each line, skipping indented lines as comments."""
    return _read_split_lines(spark, path, " ").selectExpr("fields[0] AS word")


def read_irregular_plurals(spark: SparkSession, path: str) -> DataFrame:
    """Read space-separated lines, each containing a plural followed by its base forms."""
    fields_df = _read_split_lines(spark, path, " ")
    return fields_df.selectExpr(
        "fields[0] AS word", "explode(slice(fields, 2, size(fields))) AS lemma"
    )


def _read_split_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    lines = spark.read.text(path).select(F.split("value", separator).alias("fields"))
    return lines.where("fields[0] != ''")
