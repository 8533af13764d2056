"""Complete texts of licences as published, each in a file of its SPDX name."""
