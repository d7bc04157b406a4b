"""Serialize small ONNX models manually, since only ONNX Runtime is installed."""

import numpy as np


def encode_message(*fields):
    """Encode a protobuf message from ``(field_number, value)`` pairs with int, str or bytes values."""
    encoded = bytearray()
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return bytes(encoded)


def make_node(op_type, inputs, output, **int_list_attributes):
    attributes = [
        encode_message((1, name), *((8, v) for v in values), (20, 7))
        for name, values in int_list_attributes.items()
    ]
    return encode_message(
        *((1, name) for name in inputs),
        (2, output),
        (4, op_type),
        *((5, a) for a in attributes)
    )


def make_model(nodes, weights, input_name="images", output_name="vectors"):
    """Serialize a model with one float input and one float output, both of unspecified shape."""
    initializers = [
        encode_message(
            *((1, dim) for dim in array.shape),
            (2, 1),
            (8, name),
            (9, array.astype(np.float32).tobytes())
        )
        for name, array in weights.items()
    ]
    float_tensor_type = encode_message((1, encode_message((1, 1))))
    io_fields = [
        (11, encode_message((1, input_name), (2, float_tensor_type))),
        (12, encode_message((1, output_name), (2, float_tensor_type))),
    ]
    graph = encode_message(
        *((1, node) for node in nodes),
        (2, "network"),
        *((5, tensor) for tensor in initializers),
        *io_fields
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
