"""Table sources: typed readers for the landed tables and the message log."""

from larder.sources.tables import SCHEMAS, Tables, read_table
from larder.sources.message_log import MESSAGE_SCHEMA, read_messages, stream_messages

__all__ = ["SCHEMAS", "Tables", "read_table", "MESSAGE_SCHEMA", "read_messages", "stream_messages"]
