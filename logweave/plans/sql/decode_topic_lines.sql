SELECT topic, "partition", "offset", line FROM {_decoded_messages}
