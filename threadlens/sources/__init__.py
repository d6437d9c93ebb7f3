"""Readers and writers: landed pages, ID lists, comment and result stores."""
