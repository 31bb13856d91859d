"""CLI entry point for the corpus jobs: ``python -m waymeter.llm --help``."""

from waymeter.cli import build_parser, main
from waymeter.llm import (
    bpe,
    chat,
    embeddings,
    jaccard,
    language,
    licenses,
    mixing,
    periodic,
    sharding,
    spotsigs,
    token_files,
    warc,
    whitening,
)

JOBS = (
    language.predicted_languages,
    jaccard.near_duplicate_groups,
    spotsigs.fingerprint_groups,
    periodic.collapsed_documents,
    embeddings.duplicate_embeddings,
    whitening.whitened_embeddings,
    licenses.document_licenses,
    mixing.mixed_word_counts,
    sharding.document_shards,
    chat.conversation_examples,
    bpe.token_digests,
    token_files.exported_token_checksums,
    warc.archive_pages,
)

PARSER = build_parser(
    JOBS, "waymeter.llm", "Preparing text corpora for language models."
)

if __name__ == "__main__":
    main(parser=PARSER)
