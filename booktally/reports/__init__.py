"""Report data preparation and rendering to Markdown and HTML."""
