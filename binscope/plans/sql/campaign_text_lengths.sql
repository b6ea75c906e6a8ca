SELECT source_file, row_no,
  len(regexp_extract_all(name, '[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+'))::INTEGER AS name_word_len,
  len(regexp_extract_all(blurb, '[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+'))::INTEGER AS blurb_word_len,
  length(name)::INTEGER AS name_char_len,
  length(blurb)::INTEGER AS blurb_char_len
FROM campaign_rows
