SELECT * EXCLUDE (work_key) FROM merge_movie_info
