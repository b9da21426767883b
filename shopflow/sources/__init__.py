"""Feed schemas, readers, views and table sinks."""
