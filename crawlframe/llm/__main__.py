"""Run a corpus query: `python -m crawlframe.llm shingle_groups --data IN --output OUT`."""

from crawlframe.cli import main
from crawlframe.llm import queries

QUERIES = (
    queries.page_main_text,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.ngram_scores,
    queries.shingle_groups,
    queries.embedding_groups,
    queries.repeated_passages,
    queries.source_mix,
    queries.sequence_packing,
    queries.filter_interactions,
    queries.training_triplets,
    queries.top_neighbours,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
