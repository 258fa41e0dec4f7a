"""Models trained on labels and histories. All phenotypes share each pass over the data."""
