"""End-to-end jobs that chain the library's steps and write their results."""
