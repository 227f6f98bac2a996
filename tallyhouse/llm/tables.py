"""Input table specs for the corpus operators."""

from tallyhouse.sources.spec import TableSpec, plain_fields

DOCUMENTS = TableSpec(
    "documents",
    plain_fields(
        doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
    ),
)
BENCHMARK = TableSpec("benchmark", plain_fields(item_id="bigint", text="string"))
CONVERSATIONS = TableSpec(
    "conversations",
    plain_fields(conv_id="bigint", turn="bigint", role="string", text="string"),
)
