"""File readers and writers. Any Hadoop path is supported, local or in an object store."""
