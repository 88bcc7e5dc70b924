"""Command-line interface for the corpus operators: ``python -m halfstar.llm --help``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.bpe import load_bpe
from halfstar.llm.conversations import repair_conversations
from halfstar.llm.decontamination import flag_contaminated
from halfstar.llm.jaccard_join import JaccardConfig, jaccard_components
from halfstar.llm.language_id import LanguageModel, fit_language_model
from halfstar.llm.lm_scoring import Scorer, fit_scorer
from halfstar.llm.near_duplicates import classify_near_duplicates, drop_near_duplicates
from halfstar.llm.periodic_runs import collapse_periodic_runs
from halfstar.llm.quality import clean_lines
from halfstar.llm.revisits import resolve_revisits
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from halfstar.llm.tables import ARRAYS_FILE
from halfstar.llm.token_counts import count_tokens
from halfstar.llm.warc import read_warc
from halfstar.session import create_cli_session
from halfstar.storage.files import exists
from halfstar.storage.published import find_current_version, publish
from halfstar.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator on the full input and publish the result."""
    options = _build_parser().parse_args(argv)
    with scratch_scope():
        if (result := options.run(create_cli_session(), options)) is not None:
            publish(result, options.output)


def _revisits(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Resolve the content of not-modified revisit records in a directory of WARC files."""
    return resolve_revisits(read_warc(spark, options.input))


def _fit_languages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a language classifier from a table with text and lang columns."""
    fit_language_model(spark.read.parquet(options.input)).save(spark, options.output)


def _languages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Detect each document's language using a saved classifier or one trained on a table."""
    if _is_model(spark, options.labelled):
        model = LanguageModel.load(spark, options.labelled)
    else:
        model = fit_language_model(spark.read.parquet(options.labelled))
    return model.identify(spark.read.parquet(options.input))


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove boilerplate and noisy lines, and flag documents that pass the quality filter."""
    return clean_lines(spark.read.parquet(options.input))


def _near_duplicates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    operator = drop_near_duplicates if options.drop else classify_near_duplicates
    return operator(spark.read.parquet(options.input))


def _repeated_bytes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus."""
    deduped_df = remove_repeated_bytes(
        spark.read.parquet(options.input), whole_characters=True
    )
    return deduped_df.withColumn("text", deduped_df["kept"].cast("string")).drop("kept")


def _repeated_passages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove 50-word passages that already appear in an earlier document."""
    return remove_repeated_passages(spark.read.parquet(options.input))


def _overlaps(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Cluster documents by exact Jaccard similarity of word n-grams, with no false negatives."""
    config = JaccardConfig(options.shingle_words, options.min_percent)
    return jaccard_components(
        spark.read.parquet(options.input), config, options.count_links
    )


def _loops(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Collapse consecutively repeated word sequences to their first occurrence."""
    return collapse_periodic_runs(spark.read.parquet(options.input))


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Repair malformed conversations in a table with conv_id, turn, role and text columns."""
    repairs = repair_conversations(spark.read.parquet(options.input))
    return repairs.report() if options.report else repairs.turns()


def _leaks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Flag documents contaminated by a benchmark table with item_id and text columns."""
    return flag_contaminated(
        *map(spark.read.parquet, (options.input, options.benchmark))
    )


def _fit_scorer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a language model from a table of texts."""
    fit_scorer(spark.read.parquet(options.input)).save(options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute document perplexity using a saved language model or one trained on a table."""
    if _is_model(spark, options.training):
        scorer = Scorer.load(spark, options.training)
    else:
        scorer = fit_scorer(spark.read.parquet(options.training))
    return scorer.score(spark.read.parquet(options.input))


def _count_tokens(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count tokens per document using a byte-level BPE model in the tokenizers JSON format."""
    return count_tokens(spark.read.parquet(options.input), options.tokenizer_file)


def _encode(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Encode each document as token IDs using a BPE rank file."""
    ids = load_bpe(options.rank_file).encode("text").alias("ids")
    return spark.read.parquet(options.input).select("doc_id", ids)


def _is_model(spark: SparkSession, path: str) -> bool:
    version_dir = find_current_version(spark, path)
    return version_dir is not None and exists(spark, f"{version_dir}/{ARRAYS_FILE}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar.llm",
        description="Prepare Parquet tables of doc_id and text for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *extra_inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in ("input", *extra_inputs):
            subparser.add_argument(positional)
        subparser.add_argument(
            "--output", required=True, help="where to publish the result"
        )
        return subparser

    add_command("revisits", _revisits)
    add_command("fit-languages", _fit_languages)
    add_command("languages", _languages, "labelled")
    add_command("clean", _clean)
    near_duplicates = add_command("near-duplicates", _near_duplicates)
    near_duplicates.add_argument(
        "--drop", action="store_true", help="keep one document of each class instead"
    )
    add_command("repeated-bytes", _repeated_bytes)
    add_command("repeated-passages", _repeated_passages)
    overlaps = add_command("overlaps", _overlaps)
    overlaps.add_argument(
        "--shingle-words", type=int, default=JaccardConfig.shingle_words
    )
    overlaps.add_argument("--min-percent", type=int, default=JaccardConfig.min_percent)
    overlaps.add_argument(
        "--count-links", action="store_true", help="count each one's links too"
    )
    add_command("loops", _loops)
    repair = add_command("repair", _repair)
    repair.add_argument(
        "--report", action="store_true", help="list faults and edits instead"
    )
    add_command("leaks", _leaks, "benchmark")
    add_command("fit-scorer", _fit_scorer)
    add_command("score", _score, "training")
    add_command("count-tokens", _count_tokens, "tokenizer_file")
    add_command("encode", _encode, "rank_file")
    return parser
