"""Reading and writing tables: declared schemas, versioned data sets, JSON documents, loads."""
