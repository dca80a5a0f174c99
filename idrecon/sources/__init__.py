"""Input schemas, conforming of raw exports, CSV readers and writers, and safe durable writes."""
