"""DuckDB SQL for the expected checksum query results over the input tables."""

# The 51 possible checksum characters, one for each remainder from -25 to 25.
_CHARACTERS = "".join(map(chr, range(ord("a") - 25, ord("z") + 1)))


def _check_letter_sql(sum_expr: str) -> str:
    return f"IF({sum_expr} IS NULL, 'z', '{_CHARACTERS}'[CAST(({sum_expr} - 1) % 26 AS BIGINT) + 26])"


_TEXT_LETTER = _check_letter_sql(
    "list_sum([greatest(unicode(c), 0) - 96 FOR c IN string_split(text, '')])"
)

USER_CHECKSUMS = f"""
    WITH initials AS (SELECT user_id, IF(event_type = '', 0, unicode(event_type)) AS code FROM events)
    SELECT user_id, {_check_letter_sql("sum(code - 96)")} AS checksum FROM initials GROUP BY user_id"""

DOCUMENT_CHECKSUMS = f"SELECT doc_id, {_TEXT_LETTER} AS checksum FROM documents"

CONVERSATION_CHECKSUMS = f"""
    WITH letters AS (SELECT conv_id, unicode({_TEXT_LETTER}) AS code FROM conversations)
    SELECT conv_id, count(*) AS n_texts, {_check_letter_sql("sum(code - 96)")} AS checksum FROM letters GROUP BY conv_id"""
