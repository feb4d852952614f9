"""End-to-end warehouse jobs: full build, partial rebuild and export."""
