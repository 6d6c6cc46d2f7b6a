"""DataFrame -> DataFrame operators over bars, quotes, board polls and landed files."""
