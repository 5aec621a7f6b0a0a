"""Table readers, message topics (Kafka or folders) and JDBC tables."""
