"""Strict ``from_xml`` parsing for untrusted input.

``from_xml`` does not expose the root element's name and ignores anything after its closing tag. An error page would
parse as an empty document, and two concatenated documents as just the first. It also matches names case-insensitively
unless the session is configured otherwise. It ignores the DTD, so internal entities are expanded here.
"""

from railtide.functions import Sql
from railtide.functions.logic import let

# Content allowed outside the root element: whitespace, comments, processing instructions and a DOCTYPE.
_MISC = r"\s++|<!--.*?-->|<\?.*?\?>"
_QUOTED_LITERAL = r"\x22[^\x22]*+\x22|\x27[^\x27]*+\x27"
_DOCTYPE = rf"<!DOCTYPE(?>{_QUOTED_LITERAL}|[^\[>])*+(?:\[(?>{_MISC}|{_QUOTED_LITERAL}|(?!<!--|<\?)[^\]])*+\]\s*)?>"
_PROLOG = rf"\x{{FEFF}}?(?>{_MISC}|{_DOCTYPE})*+"
_EPILOG = rf"(?>{_MISC})*+\z"

_ROOT_TAG_START = rf"(?s)\A({_PROLOG}<)([\p{{L}}_:][\p{{L}}\w:.-]*+)"
_ATTRIBUTES = r"(?:[^\x22\x27/>]++|\x22[^\x22]*+\x22|\x27[^\x27]*+\x27)*+"
_EMPTY_DOCUMENT = rf"{_ROOT_TAG_START}{_ATTRIBUTES}/>{_EPILOG}"
_NON_EMPTY_DOCUMENT = rf"{_ROOT_TAG_START}({_ATTRIBUTES}>.*</)\2(\s*>{_EPILOG})"

# Match up to an alphabetic tag or attribute name that is not all lowercase ASCII. Each match resumes where the
# previous one ended and skips comments, character data and processing instructions, which contain no names.
_NON_LOWERCASE_NAME = r"(?![a-z]++[\s=/>])(?=[\p{L}_]++[\s=/>])"
_ATTRIBUTE = r"[^\s=<>]++\s*+=\s*+(?:\x22[^\x22<]*+\x22|\x27[^\x27<]*+\x27)\s*+"
_TAG_TO_NON_LOWERCASE_NAME = (
    rf"(?:</?{_NON_LOWERCASE_NAME}|<[a-z]++\s++(?:{_ATTRIBUTE})*?{_NON_LOWERCASE_NAME})"
)
_NON_TAG_CONTENT = r"[^<]++|<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_UP_TO_NON_LOWERCASE_NAME = rf"(?s)\G(?>{_NON_TAG_CONTENT}|(?!{_TAG_TO_NON_LOWERCASE_NAME})<)*+{_TAG_TO_NON_LOWERCASE_NAME}"

# Internal entities: each match skips other DTD content up to the next entity declaration.
_ENTITY_DECLARATION_START = (
    r"<!ENTITY\s++(?!(?:amp|apos|gt|lt|quot)\s)[^\s%\x22\x27]++\s++[\x22\x27]"
)
_NEXT_ENTITY = rf"(?s)\G(?>{_MISC}|{_QUOTED_LITERAL}|(?!{_ENTITY_DECLARATION_START}).)*+<!ENTITY\s++(\S++)\s++({_QUOTED_LITERAL})\s*+>"
_TOKEN = r"(?s)[^&<]++|&[^\s&<;]++;|<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)|<\?.*?(?:\?>|\z)|."

# Documents exceeding these limits are treated as malformed, to guard against entity expansion (billion laughs) attacks.
MAX_ENTITIES = 1000
MAX_ENTITY_DEPTH = 16
MAX_ENTITY_GROWTH = 1 << 20

_CORRUPT_RECORD_COLUMN = "_corrupt_document"
_PARSER_OPTIONS = f"map('columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}', 'ignoreSurroundingSpaces', 'false')"

# Schema field for an element's direct text. It is an array because comments and child elements split the text.
TEXT_FIELD = "_VALUE: array<string>"


def element_text(element: Sql) -> Sql:
    """Return the trimmed text of a parsed element's ``TEXT_FIELD``; empty if the element or field is null."""
    return rf"btrim(concat_ws('', {element}._VALUE), ' \t\r\n')"


def root_name(text: Sql) -> Sql:
    """Extract the root element name from a well-formed document."""
    return f"regexp_extract({text}, r'{_ROOT_TAG_START}', 2)"


def expand_entities(text: Sql) -> Sql:
    """Expand a document's internal entities; null if the entity count or size limit is exceeded.

    The size is checked before each nesting level is expanded. External entities are never fetched: like undefined
    and recursive entities, they remain unresolved, which makes the document malformed.
    """
    declarations = (
        f"regexp_extract_all(prolog, r'{_NEXT_ENTITY}', {group})" for group in (1, 2)
    )
    entity = f"struct(concat('&', name, ';') AS reference, {_replacement_text('literal')} AS value)"
    entities = f"zip_with({', '.join(declarations)}, (name, literal) -> {entity})"
    expanded_token = """
        if(startswith(piece, '&'), coalesce(get(entities, int(array_position(refs, piece)) - 1).value, piece), piece)"""
    expanded_size = (
        f"aggregate(pieces, 0L, (size, piece) -> size + octet_length({expanded_token}))"
    )
    joined = f"array_join(transform(pieces, piece -> {expanded_token}), '')"
    expanded_once = let(
        f"if({expanded_size} <= octet_length({text}) + {MAX_ENTITY_GROWTH}, {joined}, NULL)",
        pieces=f"regexp_extract_all(body, r'{_TOKEN}', 0)",
    )
    step = f"(body, level) -> if(exists(refs, reference -> contains(body, reference)), {expanded_once}, body)"
    body = f"aggregate(sequence(1, {MAX_ENTITY_DEPTH}), substr({text}, length(prolog) + 1), {step})"
    expanded = let(
        f"if(size(refs) <= {MAX_ENTITIES}, concat(prolog, {body}), NULL)",
        prolog=rf"regexp_extract({text}, r'(?s)\A{_PROLOG}', 0)",
        entities=entities,
        refs="entities.reference",
    )
    return f"if(contains({text}, '<!ENTITY'), {expanded}, {text})"


def parse_document(text: Sql, schema: str) -> Sql:
    """Parse XML into a one-element array of the root's content; empty unless the entire string is well-formed.

    Schema field names must be lowercase. Other names in the document are prefixed first so that they cannot match.
    """
    # Rename the outermost tags so that they only pair up if a single element spans the whole document.
    renamed_root = f"""
        CASE WHEN {text} RLIKE r'{_NON_EMPTY_DOCUMENT}' THEN regexp_replace({text}, r'{_NON_EMPTY_DOCUMENT}', '$1_r$3_r$4')
             WHEN {text} RLIKE r'{_EMPTY_DOCUMENT}' THEN {text}
        END"""
    prefixed = (
        f"regexp_replace({renamed_root}, r'{_UP_TO_NON_LOWERCASE_NAME}', '$0other-')"
    )
    content = f"from_xml({prefixed}, '{schema}, {_CORRUPT_RECORD_COLUMN} string', {_PARSER_OPTIONS})"
    return f"filter(array({content}), parsed -> parsed IS NOT NULL AND parsed.{_CORRUPT_RECORD_COLUMN} IS NULL)"


def _replacement_text(literal: Sql) -> Sql:
    """Build an entity's replacement text: decode numeric ``<`` and ``&`` references and escape quotes in plain text."""
    content = f"regexp_replace(substr({literal}, 2, length({literal}) - 2), '&#(0*60|x0*3[cC]);', '<')"
    escaped = r"""replace(replace(content, '"', '&quot;'), "'", '&apos;')"""
    unescaped = f"regexp_replace({content}, '&#(0*38|x0*26);', '&')"
    return let(f"if(contains(content, '<'), content, {escaped})", content=unescaped)
