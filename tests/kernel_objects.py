"""Reflection helpers for accessing non-public objects in the JVM kernels."""

from pyspark import SparkContext

from ridecast.kernels import runner


def create_kernel_object(spark, name: str, *args):
    """Instantiate a kernel class using the constructor whose first parameter type matches the first argument."""
    constructors = (
        runner._get_class_loader(spark)
        .loadClass(f"ridecast.{name}")
        .getDeclaredConstructors()
    )
    (constructor,) = (
        candidate
        for candidate in constructors
        if candidate.getParameterTypes()[0].isInstance(args[0])
    )
    constructor.setAccessible(True)
    return constructor.newInstance(_to_java_array(args))


def create_kernel_cells(spark, block: bytes, width: int):
    blocks = spark.sparkContext._gateway.new_array(spark._jvm.byte, 1, 0)
    blocks[0] = bytearray(block)
    return create_kernel_object(spark, "Cells", blocks, width)


def get_kernel_field(instance, name: str):
    field = instance.getClass().getDeclaredField(name)
    field.setAccessible(True)
    return field.get(instance)


def invoke_kernel_method(instance, name: str, *args):
    (method,) = (
        candidate
        for candidate in instance.getClass().getDeclaredMethods()
        if candidate.getName() == name
    )
    method.setAccessible(True)
    return method.invoke(instance, _to_java_array(args))


def _to_java_array(values):
    gateway = SparkContext._gateway
    array = gateway.new_array(gateway.jvm.Object, len(values))
    for i, value in enumerate(values):
        array[i] = value
    return array
